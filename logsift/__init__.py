"""logsift: reduce large, nested, hour-partitioned advertising logs to small reports with Spark.

Every operator is a DataFrame -> DataFrame (or Column -> Column) transformation built from Spark's
built-in expressions, so Catalyst can prune nested columns, push filters into the Parquet scan and
plan partial aggregation.  Jobs in :mod:`logsift.plans` take ``(spark, root)`` where ``root`` is the
folder that holds the log datasets.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
