"""One stream of every scan kind, in a shared wide row, and back to the model's tables.

Jobs that must see each micro-batch's new rows of several tables together read
them as one stream: each table's rows are mapped to a common wide row tagged
with the table name, the streams are unioned, and inside a micro-batch the
rows are split back into the model's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.sources.tables import TABLE_ATTRS, Tables
from parcelscope.streaming.ingest import read_scan_stream

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("waybill", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("num", T.DoubleType()),
    ]
)

# Table -> (model column -> wide column).
WIDE_COLUMNS: dict[str, dict[str, str]] = {
    "arrival": {"waybill": "waybill", "site_name": "site", "arrival_date": "day", "cod": "num", "arrival_time": "ts"},
    "sender": {"waybill": "waybill", "sender": "text"},
    "return_scans": {
        "waybill": "waybill",
        "site": "site",
        "return_time": "ts",
        "return_date": "day",
        "pickup_site": "text",
    },
    "signed_scans": {"waybill": "waybill", "site": "site", "signed_time": "ts", "scan_date": "day"},
    "issue_parcel": {"waybill": "waybill", "site": "site", "type": "text", "scan_date": "day"},
    "delivery": {"waybill": "waybill", "site": "site", "delivery_date": "day", "delivery_time": "ts"},
    "amount": {"waybill": "waybill", "cod": "num"},
}


def to_wide(df: DataFrame, table: str, *extra: Column) -> DataFrame:
    """Rows of ``table`` as wide rows, followed by ``extra`` columns."""
    mapping = {wide: model for model, wide in WIDE_COLUMNS[table].items()}
    cols = []
    for f in WIDE_SCHEMA.fields:
        if f.name == "table_name":
            cols.append(F.lit(table).alias("table_name"))
        elif f.name in mapping:
            cols.append(F.col(mapping[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def from_wide(wide: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` among wide rows, with the table's own columns."""
    return wide.where(F.col("table_name") == table).select(
        *[F.col(w).alias(m) for m, w in WIDE_COLUMNS[table].items()]
    )


def scan_stream(
    spark: SparkSession, location: str, tables: list[str], max_files_per_trigger: int | None = None, *extra: Column
) -> DataFrame:
    """The union of the tables' file streams, as wide rows followed by ``extra`` columns."""
    streams = [to_wide(read_scan_stream(spark, location, t, max_files_per_trigger), t, *extra) for t in tables]
    return reduce(DataFrame.unionByName, streams)


def tables_from_wide(wide: DataFrame, site: DataFrame, amount: DataFrame | None = None) -> Tables:
    """The model's bundle from wide rows, with a static ``site`` table."""
    frames = {name: from_wide(wide, name) for name in WIDE_COLUMNS}
    if amount is not None:
        frames["amount"] = amount
    frames["site"] = site
    return Tables(**{attr: frames[name] for name, attr in TABLE_ATTRS.items()})
