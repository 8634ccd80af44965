"""Scan tables stored by waybill, so that joining them moves no rows.

Every fact joins scans of the same parcel. Tables that are written once and read by many
jobs are best stored in buckets of waybills: bucket k of one table then only ever meets
bucket k of another. The joins that build the facts have the waybill as their only key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.schema import SCHEMAS
from parcelscope.sources.tables import TABLE_ATTRS, Tables, read_table

BUCKETED = {table: attr for table, attr in TABLE_ATTRS.items() if "waybill" in SCHEMAS[table].names}


def write_bucketed(t: Tables, database: str, path: str, buckets: int = 64) -> Tables:
    """Write the tables that have a waybill in ``buckets`` buckets, and return them with the rest.

    They become tables of ``database``, which is made if it is missing, with their files
    under ``path``; an earlier copy there is replaced. A bucket of the largest table
    should fit a task: about one bucket for every 200 MB of it. ``site`` has no waybill
    and stays as it is.
    """
    spark = t.site.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, attr in BUCKETED.items():
        # Dealt by bucket first, so that every bucket is one sorted file.
        dealt = getattr(t, attr).repartition(buckets, "waybill")
        writer = dealt.write.bucketBy(buckets, "waybill").sortBy("waybill").mode("overwrite").option("path", f"{path}/{table}")
        writer.saveAsTable(f"`{database}`.`{table}`")
    return t.with_tables(**_stored(spark, database))


def read_bucketed(spark: SparkSession, location: str, database: str, path: str, buckets: int = 64) -> Tables:
    """The tables that ``write_bucketed`` left under ``path``, in a later session; ``site`` comes from ``location``.

    Needed where the session's catalog does not outlive it; tables that it still knows are left alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in BUCKETED:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet "
            f"CLUSTERED BY (waybill) SORTED BY (waybill) INTO {buckets} BUCKETS LOCATION '{path}/{table}'"
        )
    return Tables(site=read_table(spark, location, "site"), **_stored(spark, database))


def _stored(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {attr: spark.table(f"`{database}`.`{table}`") for table, attr in BUCKETED.items()}
