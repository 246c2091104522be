"""Declared schemas of the monitoring tables and a reader that enforces them.

Reading with a declared schema (never inference) means a malformed file fails
loudly instead of silently changing a column's type, and lets Parquet prune
columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("network", T.StringType()),
        T.StructField("opened", T.DateType()),
    ]),
    "monitors": T.StructType([
        T.StructField("monitor_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("serial", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("installed", T.DateType()),
        T.StructField("removed", T.DateType()),
    ]),
    "reading_feed": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("monitor_id", T.LongType()),
        T.StructField("obs_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("co_raw", T.StringType()),
        T.StructField("avg8_raw", T.StringType()),
        T.StructField("flag_raw", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("source", T.StringType()),
    ]),
    "export_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("monitor_a", T.LongType()),
        T.StructField("monitor_b", T.LongType()),
        T.StructField("first_line", T.IntegerType()),
        T.StructField("last_line", T.IntegerType()),
        T.StructField("exported_ts", T.TimestampType()),
    ]),
    "export_lines": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
