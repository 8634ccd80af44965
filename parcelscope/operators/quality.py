"""Input checks and data-quality reports over the eight tables.

Parquet does not enforce the model's NOT NULL, key and waybill rules, and the
scan tables are exported with repeats, spelling variants and stray site names.
These reports measure all of that with grouped counts and anti joins; every
one is a single lazy DataFrame, so one action computes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators.common import bounded_broadcast
from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.schema import KEYS, SCHEMAS
from parcelscope.sources.tables import Tables

# Tables whose waybills must belong to an arrived parcel.
ORPHAN_TABLES = ("sender", "return_scans", "signed_scans", "issue_parcel", "delivery")

# Join key of each scan table, as the KPI jobs match it.
SCAN_JOIN_KEYS: dict[str, tuple[str, ...]] = {
    "arrival": ("waybill", "site_name"),
    "sender": ("waybill",),
    "return_scans": ("waybill", "site"),
    "signed_scans": ("waybill", "site"),
    "issue_parcel": ("waybill", "site", "scan_date"),
    "delivery": ("waybill", "site", "delivery_date"),
}

# Columns of the scan tables that name a site, checked against ``site``.
SITE_COLUMNS = (
    ("arrival", "site_name"),
    ("delivery", "site"),
    ("signed_scans", "site"),
    ("return_scans", "site"),
    ("return_scans", "pickup_site"),
    ("issue_parcel", "site"),
)

SITE_LOOKUP_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def squash_spaces(c: Column) -> Column:
    """Outer white space removed and inner runs of white space made one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def input_checks(t: Tables) -> DataFrame:
    """Breaches of the declared not-null, key and waybill rules: one row per (table, check).

    ``not_null:<column>`` counts NULLs of every NOT NULL column; ``unique:<key>``
    counts rows beyond the distinct key values of ``site`` and ``amount``;
    ``orphan:waybill`` counts rows of the other scan tables whose waybill matches
    no arrival exactly. Zero counts are reported too.
    """
    frames = t.by_table_name()
    parts = []
    for table, schema in SCHEMAS.items():
        required = [f.name for f in schema.fields if not f.nullable]
        counts = [
            F.struct(
                F.lit(f"not_null:{c}").alias("check"),
                F.coalesce(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0)).cast("long").alias("violations"),
            )
            for c in required
        ]
        # One pass over the table computes all its not-null counts.
        parts.append(
            frames[table].agg(F.array(*counts).alias("c")).select(F.lit(table).alias("table_name"), F.inline("c"))
        )
    for table, key in KEYS.items():
        (k,) = key
        parts.append(
            frames[table]
            .groupBy(k)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(f"unique:{k}").alias("check"), "violations")
        )
    arrived = t.arrival.select("waybill").distinct()
    scans = _union([frames[name].select(F.lit(name).alias("table_name"), "waybill") for name in ORPHAN_TABLES])
    orphans = (
        scans.join(arrived, "waybill", "left_anti").groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    )
    names = t.arrival.sparkSession.createDataFrame([(n,) for n in ORPHAN_TABLES], "table_name string")
    parts.append(
        names.join(orphans, "table_name", "left").select(
            "table_name", F.lit("orphan:waybill").alias("check"), F.coalesce("n", F.lit(0)).cast("long").alias("violations")
        )
    )
    return _union([p.select("table_name", "check", "violations") for p in parts])


def repeated_scan_report(t: Tables) -> DataFrame:
    """Repeated whole rows and repeated join keys in each scan table.

    Rows are first counted per distinct whole row, then per join key, so no
    step holds more than one row per key.
    """
    frames = t.by_table_name()
    parts = []
    for table, key in SCAN_JOIN_KEYS.items():
        df = frames[table]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).cast("long").alias("keys"),
                F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("repeated_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                "keys",
                F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
            )
        )
    return _union(parts)


def scan_anomalies(t: Tables) -> DataFrame:
    """Scans whose timing or place contradicts the parcel's arrival.

    Kinds: signed_before_arrival, signed_at_other_site, return_before_arrival,
    returned_after_signature, attempt_without_arrival. All scans are compared in
    one pass with one-row-per-key summaries of arrivals and signatures, never row
    to row. One scan can be of two kinds.
    """
    scans = _union(
        [
            t.signed.select(F.lit("signed").alias("scan"), "waybill", "site", "scan_date"),
            t.returns.select(F.lit("return").alias("scan"), "waybill", "site", F.col("return_date").alias("scan_date")),
            t.delivery.select(F.lit("attempt").alias("scan"), "waybill", "site", F.col("delivery_date").alias("scan_date")),
        ]
    ).distinct()
    arrived = t.arrival.select("waybill").distinct().withColumn("arrived", F.lit(True))
    at_site = t.arrival.groupBy("waybill", F.col("site_name").alias("site")).agg(
        F.max("arrival_date").alias("last_arrival"), F.lit(True).alias("arrived_here")
    )
    first_signed = t.signed.groupBy("waybill", "site").agg(F.min("scan_date").alias("first_signed"))

    def is_a(scan: str) -> Column:
        return F.col("scan") == scan

    late_arrival = F.col("last_arrival") > F.col("scan_date")
    conditions = {
        "signed_before_arrival": is_a("signed") & late_arrival,
        "signed_at_other_site": is_a("signed") & F.col("arrived").isNotNull() & F.col("arrived_here").isNull(),
        "return_before_arrival": is_a("return") & late_arrival,
        "returned_after_signature": is_a("return") & (F.col("first_signed") <= F.col("scan_date")),
        "attempt_without_arrival": is_a("attempt") & F.col("arrived").isNull(),
    }
    kinds = F.array_compact(F.array(*[F.when(found, kind) for kind, found in conditions.items()]))
    return (
        scans.join(arrived, "waybill", "left")
        .join(at_site, ["waybill", "site"], "left")
        .join(first_signed, ["waybill", "site"], "left")
        .select(F.explode(kinds).alias("kind"), "waybill", "site", "scan_date")
    )


def unknown_sites(t: Tables) -> DataFrame:
    """Site names used in scans that match no site record, with a likely intended site.

    close_match is the least site name equal to the value after trimming and
    lower-casing both. Values are counted per column first, so only distinct
    names reach the joins with the (size-checked, broadcast) site table.
    """
    frames = t.by_table_name()
    used = _union(
        [
            frames[table]
            .groupBy(F.col(col).alias("site_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "site_value", "rows")
            for table, col in SITE_COLUMNS
        ]
    )
    known = bounded_broadcast(t.site.select(F.col("site").alias("site_value")), SITE_LOOKUP_ROWS)
    loose = bounded_broadcast(
        t.site.groupBy(F.lower(F.trim(F.col("site"))).alias("loose")).agg(F.min("site").alias("close_match")),
        SITE_LOOKUP_ROWS,
    )
    return (
        used.join(known, "site_value", "left_anti")
        .withColumn("loose", F.lower(F.trim(F.col("site_value"))))
        .join(loose, "loose", "left")
        .select("table_name", "column_name", "site_value", "rows", "close_match")
    )


def exempt_sender_variants(sender: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Sender names that are exempt senders in all but spelling, with their row and parcel counts."""
    canonical = F.upper(squash_spaces(F.col("sender")))
    return (
        sender.select("waybill", "sender", canonical.alias("canonical"))
        .where(F.col("canonical").isin(*policy.exempt_senders) & ~F.col("sender").isin(*policy.exempt_senders))
        .groupBy(F.col("sender").alias("raw_sender"), "canonical")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("waybill").cast("long").alias("waybills"))
    )


def payment_type_conflicts(t: Tables) -> DataFrame:
    """Parcels whose arrival scan and cash-due record disagree on COD versus prepaid."""
    arrivals = t.arrival.select("waybill", rules.arrival_parcel_type(F.col("cod")).alias("arrival_type")).distinct()
    am = t.amount.select("waybill", F.col("cod").alias("amount_cod"))
    return (
        arrivals.join(am, "waybill", "left")
        .withColumn("amount_type", rules.delivery_parcel_type(F.col("amount_cod")))
        .where(F.col("arrival_type") != F.col("amount_type"))
        .select("waybill", "arrival_type", "amount_type", "amount_cod")
    )


def _pieces(name: Column, length: Column, shift: Column | int) -> Column:
    """The three pieces, each moved by ``shift`` places, that a name of ``length`` characters is cut into."""

    def piece(i: int) -> Column:
        start, stop = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
        fits = (start + shift >= 0) & (stop + shift <= F.length(name))
        return F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(name, start + shift + 1, stop - start).alias("text")))

    return F.array_compact(F.array(*[piece(i) for i in range(3)]))


def misspelt_site_names(t: Tables) -> DataFrame:
    """Sites that an unknown site name in the scans may stand for: those at most two edits away.

    Letter case and spacing do not count; an edit inserts, deletes or replaces one
    character. All candidates are listed, ties too. Two edits leave at least one third of
    a name as it was, at most two places from where it stood. So names only meet where
    they share such a piece, and their distance is worked out for those pairs alone.
    """
    frames = t.by_table_name()
    used = _union([frames[table].select(F.col(col).alias("site_value")) for table, col in SITE_COLUMNS])
    counted = used.groupBy("site_value").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counted.join(t.site.select(F.col("site").alias("site_value")), "site_value", "left_anti").where("site_value is not null")

    name, length = F.col("name"), F.col("length")
    asked = unknown.withColumn("name", F.lower(squash_spaces("site_value")))
    asked = asked.withColumn("length", F.explode(F.sequence(F.greatest(F.length(name) - 2, F.lit(0)), F.length(name) + 2)))
    asked = asked.withColumn("shift", F.explode(F.array(*[F.lit(i) for i in range(-2, 3)])))
    asked = asked.select("site_value", "rows", "name", F.explode(_pieces(name, length, F.col("shift"))).alias("piece"))
    sites = t.site.where("site is not null").select(F.col("site").alias("candidate"), F.lower(squash_spaces("site")).alias("name"))
    sites = sites.select("candidate", name.alias("site_name"), F.explode(_pieces(name, F.length(name), F.lit(0))).alias("piece"))

    pairs = asked.join(sites, "piece").drop("piece").distinct()
    edits = F.levenshtein("name", "site_name").alias("edits")
    return pairs.select("site_value", "candidate", edits, "rows").where("edits <= 2")
