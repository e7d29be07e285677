"""End-to-end jobs.  Each job function takes ``(spark, root)``, reads the named log datasets
below ``root`` and returns the report as a DataFrame; the DataFrame-level transforms they are
built from are exported beside them."""
