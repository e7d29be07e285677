"""Named log datasets: where their files live and the nested schemas jobs declare for them.

A dataset is read in one of three layouts:

* ``flat``: one Parquet file (or folder) per dataset, ``{root}/{name}.parquet``, holding a
  ``log_hour`` column.  Hours are selected with a filter on ``log_hour``; Parquet row-group
  statistics skip the other hours.
* ``hourly``: the logging system's own layout, a folder per hour built from a strftime template
  such as ``{root}/{name}/%Y/%m/%d/%HH/`` holding one file per minute.  Hours are selected by
  listing only their folders, and ``log_hour`` is taken from the folder name.
* ``partitioned``: tables written by our own sinks, partitioned by ``hour_key`` (the hour's epoch
  seconds, independent of any time zone); Spark prunes partitions from an ``hour_key`` filter.

Declared schemas list only the nested fields a job needs, so the Parquet reader skips the rest;
a declared field that a file lacks reads as NULL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from logsift.session import glob_matches, path_exists
from logsift.sources.hours import hour_path

# Full declared schemas of the log datasets (every field nullable).
BID_REQUESTS_DDL = (
    "timestamp BIGINT, is_bid BOOLEAN, "
    "BidRequest STRUCT<id: BINARY, google_query_id: STRING, publisher_id: STRING, url: STRING, "
    "user_agent: STRING, mobile: STRUCT<is_app: BOOLEAN, app_id: STRING>, "
    "adslot: ARRAY<STRUCT<native_ad_template: ARRAY<STRUCT<required_fields: BIGINT>>>>>, "
    "log_hour TIMESTAMP"
)
BID_FEEDBACK_DDL = (
    "timestamp BIGINT, "
    "bid_response_feedback STRUCT<request_id: BINARY, creative_status_code: INT, "
    "cpm_micros: BIGINT, minimum_bid_to_win: BIGINT, buyer_creative_id: STRING>, "
    "log_hour TIMESTAMP"
)
_IMPLOG = (
    "implog STRUCT<timestamp: BIGINT, implog_info: STRUCT<media_id: INT, advertiser_id: STRING, "
    "cost_per_mille: BIGINT, rtblog: STRUCT<timestamp: BIGINT, rtblog_info: STRUCT<"
    "BidRequest: STRUCT<url: STRING, user_agent: STRING, "
    "mobile: STRUCT<is_app: BOOLEAN, app_id: STRING>>>>>>"
)
IMP_CLICKS_DDL = (
    f"record_id STRING, {_IMPLOG}, "
    "clickloglist ARRAY<STRUCT<timestamp: BIGINT, is_valid: BOOLEAN>>, log_hour TIMESTAMP"
)
IMP_CONVERSIONS_DDL = (
    f"record_id STRING, {_IMPLOG}, "
    "convloglist_from_click ARRAY<STRUCT<timestamp: BIGINT, conversion_id: STRING, "
    "buy_order: STRING, value: FLOAT>>, log_hour TIMESTAMP"
)
NATIVE_REQUESTS_DDL = (
    "timestamp BIGINT, is_bid BOOLEAN, media_id INT, "
    "BidRequest STRUCT<id: STRING, site: STRUCT<page: STRING, domain: STRING, name: STRING>, "
    "imp: ARRAY<STRUCT<id: STRING, tagid: STRING, bidfloor: DOUBLE, bidfloorcur: STRING, "
    "native: STRUCT<request: STRING>>>>, log_hour TIMESTAMP"
)

# Subsets declared by the report jobs: only what each job reads.
CONVERSION_REPORT_DDL = (
    "record_id STRING, implog STRUCT<timestamp: BIGINT, implog_info: STRUCT<media_id: INT, "
    "rtblog: STRUCT<rtblog_info: STRUCT<BidRequest: STRUCT<"
    "mobile: STRUCT<is_app: BOOLEAN, app_id: STRING>>>>>>, "
    "convloglist_from_click ARRAY<STRUCT<timestamp: BIGINT, buy_order: STRING, value: FLOAT>>, "
    "log_hour TIMESTAMP"
)
CLICK_FEATURES_DDL = (
    "record_id STRING, implog STRUCT<timestamp: BIGINT, implog_info: STRUCT<media_id: INT, "
    "advertiser_id: STRING, cost_per_mille: BIGINT, rtblog: STRUCT<timestamp: BIGINT, "
    "rtblog_info: STRUCT<BidRequest: STRUCT<url: STRING, user_agent: STRING, "
    "mobile: STRUCT<is_app: BOOLEAN, app_id: STRING>>>>>>, "
    "clickloglist ARRAY<STRUCT<is_valid: BOOLEAN>>, log_hour TIMESTAMP"
)
BIDS_FOR_FEEDBACK_DDL = (
    "timestamp BIGINT, is_bid BOOLEAN, BidRequest STRUCT<id: BINARY, publisher_id: STRING, "
    "mobile: STRUCT<is_app: BOOLEAN>>, log_hour TIMESTAMP"
)

# Profiling reads sparse_records with its own file schema; scans declare only what they count.
SPARSE_RECORDS_DDL = "timestamp BIGINT, payload STRUCT<rec_id: BINARY>, log_hour TIMESTAMP"

DATASETS: dict[str, str] = {
    "sparse_records": SPARSE_RECORDS_DDL,
    "bid_requests": BID_REQUESTS_DDL,
    "bid_feedback": BID_FEEDBACK_DDL,
    "imp_clicks": IMP_CLICKS_DDL,
    "imp_conversions": IMP_CONVERSIONS_DDL,
    "native_requests": NATIVE_REQUESTS_DDL,
}

# Per-hour folder of one minute file each, as the logging system writes them.
HOURLY_TEMPLATE = "%Y/%m/%d/%HH/"
LOG_TABLES = (
    "bid_requests", "bid_feedback", "imp_clicks", "imp_conversions", "native_requests",
    "sparse_records",
)


def schema_of(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


@dataclass(frozen=True)
class LogStore:
    """Where the named datasets live and how their hours map to files."""

    root: str
    layout: str = "flat"
    template: str = HOURLY_TEMPLATE
    #: Hour templates of datasets that are filed differently, such as ``ads/clicks/%Y%m%d/%H-%M``:
    #: below ``root``, or absolute.
    templates: Mapping[str, str] = field(default_factory=dict)

    def dataset_path(self, name: str) -> str:
        if self.layout == "flat":
            return f"{self.root.rstrip('/')}/{name}.parquet"
        return f"{self.root.rstrip('/')}/{name}"

    def hour_glob(self, name: str, hour: datetime) -> str:
        """Glob of every minute file of one hour of a dataset (``hourly`` layout)."""
        return f"{hour_path(self.hour_template(name), hour)}*"

    def hour_template(self, name: str) -> str:
        """The full path template of a dataset's hours (``hourly`` layout)."""
        own = self.templates.get(name)
        if own is None:
            return f"{self.dataset_path(name)}/{self.template}"
        return own if own.startswith("/") or "://" in own else f"{self.root.rstrip('/')}/{own}"

    def missing_hours(self, spark: SparkSession, name: str, hours: list[datetime]) -> list[datetime]:
        """Those of ``hours`` that have no files, or no rows in the ``flat`` layout."""
        if self.layout == "hourly":
            found = [h for h in hours if glob_matches(spark, self.hour_glob(name, h))]
        elif self.layout == "partitioned":
            folder = self.dataset_path(name)
            found = [h for h in hours if path_exists(spark, f"{folder}/hour_key={int(h.timestamp())}")]
        else:
            rows = (spark.read.schema("log_hour TIMESTAMP").parquet(self.dataset_path(name))
                    .where(F.col("log_hour").isin([F.lit(h) for h in hours])).select(F.unix_seconds("log_hour")).distinct())
            found = [datetime.fromtimestamp(r[0], timezone.utc) for r in rows.collect()]
        return sorted(set(hours) - set(found))

    def read(
        self,
        spark: SparkSession,
        name: str,
        schema: str | StructType | None = None,
        hours: list[datetime] | None = None,
        skip_missing: bool = False,
    ) -> DataFrame:
        """Read a dataset, optionally only the given file hours, with a declared schema.

        With ``schema=None`` the files' own schema is used.  A missing hour fails the read unless
        ``skip_missing`` is set: one without files, or without rows in the ``flat`` layout.
        """
        if isinstance(schema, str):
            schema = schema_of(schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        if self.layout == "hourly":
            return self._read_hourly(spark, name, schema, hours, skip_missing)
        if self.layout == "partitioned":
            df = spark.read.parquet(self.dataset_path(name))
            if hours is not None:
                if not skip_missing:
                    _require(name, self.missing_hours(spark, name, hours))
                df = df.where(F.col("hour_key").isin([int(h.timestamp()) for h in hours]))
            df = df.drop("hour_key")
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df
        df = reader.parquet(self.dataset_path(name))
        if hours is not None:
            if not skip_missing:
                _require(name, self.missing_hours(spark, name, hours))
            df = df.where(F.col("log_hour").isin([F.lit(h) for h in hours]))
        return df

    def stream(self, spark: SparkSession, name: str, schema: str | StructType,
               max_files: int | None = None, max_file_age: str = "60d") -> DataFrame:
        """A dataset as a stream of arriving files (``hourly`` layout), in any order of their hours.

        Every file below the dataset's path template is read once.  A file that was last changed more
        than ``max_file_age`` before the newest one counts as seen, which bounds the list of files
        that the stream remembers; the first batch takes files of any age.
        """
        if self.layout != "hourly":
            raise ValueError("only datasets in hour folders are read as streams this way")
        schema = schema_of(schema) if isinstance(schema, str) else schema
        template = self.hour_template(name)
        reader = (spark.readStream.schema(StructType([f for f in schema.fields if f.name != "log_hour"]))
                  .option("maxFileAge", max_file_age))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        files = re.sub(r"(%[YmdHM]|\*)+", "*", template)
        df = reader.parquet(f"{files}*" if files.endswith("/") else files)
        return df.withColumn("log_hour", path_hour(F.col("_metadata.file_path"), template))

    def _read_hourly(self, spark, name, schema, hours, skip_missing):
        if hours is None:
            raise ValueError("the hourly layout needs the list of hours to read")
        missing = self.missing_hours(spark, name, hours)
        if not skip_missing:
            _require(name, missing)
        globs = [self.hour_glob(name, h) for h in hours if h not in missing]
        if schema is not None and "log_hour" in schema.fieldNames():
            schema = StructType([f for f in schema.fields if f.name != "log_hour"])
        reader = spark.read if schema is None else spark.read.schema(schema)
        if not globs:
            empty = spark.createDataFrame([], schema) if schema is not None else None
            if empty is None:
                raise FileNotFoundError(f"no hour of {name} found")
            return empty.withColumn("log_hour", F.lit(None).cast("timestamp"))
        df = reader.parquet(*globs)
        return df.withColumn("log_hour", path_hour(F.col("_metadata.file_path"), self.hour_template(name)))


def _require(name: str, missing: list[datetime]) -> None:
    if missing:
        raise FileNotFoundError(f"missing hours of {name}: " + ", ".join(f"{h:%Y-%m-%d %H}:00" for h in missing[:5]))


def path_hour(path: Column, template: str = HOURLY_TEMPLATE) -> Column:
    """The hour that the strftime ``template`` encodes in a path, as a UTC timestamp."""
    digits, seen, pattern = {"%Y": 4, "%m": 2, "%d": 2, "%H": 2}, [], ""
    # What comes before the first token is the same for all hours and may be written differently.
    for piece in re.split(r"(%[YmdHM]|\*)", template[template.index("%"):]):
        if piece in digits:
            pattern += rf"(\d{{{digits[piece]}}})"
            seen.append(piece)
        else:
            pattern += "[^/]*" if piece in ("%M", "*") else re.escape(piece)
    before = template[:template.index("%")].rsplit("/", 1)[-1]
    year, month, day, hour = (F.regexp_extract(path, f"(?:^|/){re.escape(before)}{pattern}", seen.index(t) + 1)
                              for t in digits)
    return F.to_timestamp(F.concat(F.concat_ws("-", year, month, day), F.lit("T"), hour, F.lit(":00:00Z")),
                          "yyyy-MM-dd'T'HH:mm:ssXXX")


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a whole dataset of the flat layout, with a declared schema if given."""
    return LogStore(root).read(spark, name, schema)
