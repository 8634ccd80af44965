"""Arrival KPIs counted once per visit of a parcel to a site.

The ledger matches scans by parcel and site alone. A parcel that comes to a site twice
has both signatures and returns matched to both arrivals, and repeated scans multiply its
rows. Here each signature and return belongs to one visit, and each visit counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators import bonus, facts
from parcelscope.operators.common import bounded_broadcast, same
from parcelscope.policy import DEFAULT, SASC, VENDOR_RETURN, Policy
from parcelscope.sources.tables import Tables

VISIT = ["waybill", "site_name", "arrival_date"]


def _visits_and_scans(t: Tables) -> DataFrame:
    """Every arrival, signature and return with the visit it belongs to, a parcel's rows in one partition.

    Visits and scans are sorted together, so each scan finds its visit in one pass over
    the few rows of its parcel. Columns: ``VISIT``, day, cod, signed_time, pickup_site and
    ``scan`` ('visit', 'signed' or 'returned').
    """
    sources = [
        ("visit", t.arrival, "site_name", "arrival_date", F.col("cod"), F.lit(None), F.lit(None)),
        ("signed", t.signed, "site", "scan_date", F.lit(None), F.col("signed_time"), F.lit(None)),
        ("returned", t.returns, "site", "return_date", F.lit(None), F.lit(None), F.col("pickup_site")),
    ]
    rows = reduce(
        DataFrame.unionByName,
        [
            df.select(
                "waybill",
                F.col(site).alias("site_name"),
                F.col(day).alias("day"),
                F.lit(scan).alias("scan"),
                cod.cast("double").alias("cod"),
                signed_time.cast("timestamp_ntz").alias("signed_time"),
                pickup_site.cast("string").alias("pickup_site"),
            )
            for scan, df, site, day, cod, signed_time, pickup_site in sources
        ],
    )
    is_visit = F.col("scan") == "visit"
    visit = F.when(is_visit, F.col("day"))
    parcel = Window.partitionBy("waybill", "site_name")
    up_to_now = parcel.orderBy("day", ~is_visit).rowsBetween(Window.unboundedPreceding, 0)
    own = F.coalesce(F.last(visit, ignorenulls=True).over(up_to_now), F.min(visit).over(parcel))
    # All later steps group by waybill and more or join by waybill, so this is the only time that these rows move.
    return rows.repartition("waybill").withColumn("arrival_date", F.when(is_visit, F.col("day")).otherwise(own))


def scans_by_visit(t: Tables) -> DataFrame:
    """Every signature and return with the visit it belongs to.

    That is the latest visit of its parcel and site up to the scan's day, or the
    earliest one if all are later; scans without any visit are left out. Columns:
    ``VISIT``, day, signed_time, pickup_site and ``scan`` ('signed' or 'returned').
    """
    found = _visits_and_scans(t).where("scan <> 'visit' and arrival_date is not null")
    return found.select(*VISIT, "day", "signed_time", "pickup_site", "scan")


def visit_facts(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """One arrival fact per visit, scored from the visit's own scans.

    Columns as in ``arrival_facts``. Where several scans of the visit, or several
    senders, would score it differently, the greatest flag holds; a visit is COD if
    any of its arrival scans carries cash.
    """
    named = F.col("waybill").isNotNull() & F.col("site_name").isNotNull() & F.col("arrival_date").isNotNull()
    # Repeated scans score a visit alike, so one of each is enough.
    signed = F.when(F.col("scan") == "signed", F.struct("signed_time", F.col("day").alias("signed_date")))
    returned = F.when(F.col("scan") == "returned", F.struct(F.col("day").alias("return_date"), "pickup_site"))
    own = (
        _visits_and_scans(t)
        .where((F.col("scan") == "visit") | named)
        .groupBy(*VISIT)
        .agg(F.max("cod").alias("cod"), F.collect_set(signed).alias("signed"), F.collect_set(returned).alias("returned"))
        .select(*VISIT, "cod", "returned", F.inline_outer("signed"))
        .select(*VISIT, "cod", "signed_time", "signed_date", F.inline_outer("returned"))
    )
    missorted = facts.wrong_sorted(t.issue_parcel, policy).withColumnRenamed("waybill", "w_waybill")
    site = t.site.select(F.col("site").alias("site_name"), F.col("site").alias("site_key"), F.col("type").alias("site_type"))
    matches = (
        own.join(t.sender.select("waybill", "sender"), "waybill", "left")
        .join(missorted, (F.col("waybill") == F.col("w_waybill")) & same(F.col("site_name"), F.col("site")), "left")
        .join(bounded_broadcast(site, facts.SITE_BROADCAST_ROWS), "site_name", "left")
    )
    flags = facts.arrival_flag_columns(policy)
    scored = matches.select(*VISIT, "signed_time", *[column.alias(name) for name, column in flags.items()])
    rest = [c for c in facts.ARRIVAL_FACT_COLUMNS if c not in VISIT]
    merged = scored.groupBy(*VISIT).agg(*[(F.min if c == "parcel_type" else F.max)(c).alias(c) for c in rest])  # 'COD' sorts first
    return merged.select(*facts.ARRIVAL_FACT_COLUMNS)


def visit_pay_correction(arrival_facts: DataFrame, visits: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Pay per site and arrival KPI as the ledger has it, and if every visit counted once."""

    def paid(rows: DataFrame, name: str) -> DataFrame:
        priced = bonus.price(bonus.arrival_kpi_counts(rows, policy, [SASC, VENDOR_RETURN]), policy)
        other = {"current_payable", "visit_payable"} - {name}
        return priced.select("site", "kpi", F.coalesce("payable", F.lit(0)).alias(name), *[F.lit(0).cast("long").alias(c) for c in other])

    both = paid(arrival_facts, "current_payable").unionByName(paid(visits, "visit_payable"))
    sums = both.groupBy("site", "kpi").agg(*[F.sum(c).alias(c) for c in ("current_payable", "visit_payable")])
    return sums.withColumn("difference", F.col("visit_payable") - F.col("current_payable"))
