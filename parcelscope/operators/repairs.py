"""Repair of scan values that miss their match only by letter case or spacing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.common import bounded_broadcast
from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.tables import TABLE_ATTRS, Tables

# What each text column of the scan tables should match.
MATCHES = {
    "arrival": {"site_name": "site"},
    "sender": {"waybill": "waybill", "sender": "sender"},
    "return_scans": {"waybill": "waybill", "site": "site", "pickup_site": "site"},
    "signed_scans": {"waybill": "waybill", "site": "site"},
    "issue_parcel": {"waybill": "waybill", "site": "site", "type": "type"},
    "delivery": {"waybill": "waybill", "site": "site"},
}


def plain_form(value: Column) -> Column:
    """Lower case, no outer white space, one space for each inner run of it."""
    return F.lower(F.trim(F.regexp_replace(value, r"[ \t\r\n]+", " ")))


def _known_values(t: Tables, policy: Policy) -> DataFrame:
    fixed = [("sender", s) for s in policy.exempt_senders] + [("type", policy.missort_type)]
    listed = t.site.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("known")) for k, v in fixed]))
    )
    waybills = t.arrival.select(F.lit("waybill").alias("kind"), F.col("waybill").alias("known"))
    sites = t.site.select(F.lit("site").alias("kind"), F.col("site").alias("known"))
    return waybills.unionByName(sites).unionByName(listed).where("known IS NOT NULL").distinct()


def text_repairs(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Values that equal a known one but for case and spacing, with that value, or null if there are several.

    Each table is read once. Values are counted before they meet the known ones,
    so a site with a large share of all scans is one row by then.
    """
    values = reduce(
        DataFrame.unionByName,
        [
            getattr(t, TABLE_ATTRS[table]).select(
                F.lit(table).alias("table_name"),
                F.inline(F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(c).alias("raw_value"))
                    for c, kind in columns.items()
                ])),
            )
            for table, columns in MATCHES.items()
        ],
    )
    counted = values.groupBy("table_name", "column_name", "kind", "raw_value").agg(F.count("*").alias("rows"))
    known = _known_values(t, policy)
    alike = known.groupBy("kind", plain_form(F.col("known")).alias("plain")).agg(
        F.count("*").alias("n_known"), F.min("known").alias("known")
    )
    unmatched = counted.join(known.withColumnRenamed("known", "raw_value"), ["kind", "raw_value"], "left_anti")
    return (
        unmatched.withColumn("plain", plain_form(F.col("raw_value")))
        .join(alike, ["kind", "plain"])
        .select("table_name", "column_name", "raw_value", F.when(F.col("n_known") == 1, F.col("known")).alias("repaired_value"), "rows")
    )


def repaired_table(df: DataFrame, table: str, repairs: DataFrame) -> DataFrame:
    """``df`` with every repairable value of ``table`` replaced; all rows and other values stay.

    The few spellings of sites, senders and types are broadcast after a count;
    misspelt waybills grow with the scans and are joined by waybill.
    """
    out = df
    for column, kind in MATCHES[table].items():
        fixes = repairs.where(
            (F.col("table_name") == table) & (F.col("column_name") == column) & F.col("repaired_value").isNotNull()
        ).select(F.col("raw_value").alias(column), F.col("repaired_value").alias("_repaired"))
        fixes = fixes if kind == "waybill" else bounded_broadcast(fixes, 100_000)
        out = out.join(fixes, column, "left").withColumn(column, F.coalesce("_repaired", column)).drop("_repaired")
    return out.select(df.columns)
