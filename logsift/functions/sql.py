"""Functions callable by name from SQL text in a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logsift.functions.columns import MOBILE_KEYWORDS
from logsift.functions.likelihood import register_likelihood_functions

CLASSIFY_NAME = "Demo_Classify"


def classify_sql(ua: str) -> str:
    """SQL text of the platform classifier: 'CatA' if a keyword is in lower(ua), else 'Others'."""
    hits = " OR ".join([f"contains(lower({ua}), '{k}')" for k in MOBILE_KEYWORDS])
    return f"CASE WHEN {hits} THEN 'CatA' ELSE 'Others' END"


def register_sql_functions(spark: SparkSession) -> None:
    """Make the classifier and the two binomial functions callable from SQL in this session."""
    register_likelihood_functions(spark)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {CLASSIFY_NAME}(ua STRING) RETURNS STRING "
        f"RETURN {classify_sql('ua')}"
    )
