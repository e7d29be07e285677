"""Files of the digest index, whatever the number of tasks that write it."""

import glob

import pytest

from logsift.llm import digest_index


@pytest.mark.parametrize("tasks", [8, 64, 211])
def test_one_file_per_bucket_and_load(spark, scratch, tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        index = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=16)
        table = spark.range(2000).selectExpr("id AS doc_id", "'text ' || id AS text")
        index.add(table.select("doc_id", digest_index.text_digest().alias("digest")))
        assert index.known().count() == 2000
        assert 0 < len(glob.glob(f"{scratch}/index/digests/*.parquet")) <= 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
