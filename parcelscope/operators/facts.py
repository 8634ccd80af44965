"""Parcel-level fact tables: every arrival and every delivery attempt, scored.

Both fact sets are chains of left outer equi-joins from a scan table, followed
by one projection of flag expressions. The joins keep the scan tables' bag
semantics on purpose: repeated signature, return and sender rows multiply
fact rows, exactly as the bonus has always been computed (``Policy.dedupe_scans``
turns that off).

Plan shape: all scan tables are joined with the waybill as the only key; site and
day are checked on the few pairs of a parcel. So every table shuffles once, by
waybill, and joined rows never do. ``site`` is broadcast after a size check.
No join here is a cross, range or nested-loop join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators.common import bounded_broadcast, distinct_per_parcel, earliest_per_key, same
from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.tables import Tables

# Largest ``site`` table that is broadcast to every task; beyond it the join shuffles.
SITE_BROADCAST_ROWS = 1_000_000

ARRIVAL_FACT_COLUMNS = (
    "waybill",
    "arrival_date",
    "site_name",
    "signed_time",
    "parcel_type",
    "wrong_sorting_flag",
    "sasc",
    "ontime_return",
    "sender_flag",
    "arrived_volume",
    "shipment_type",
    "return_vol",
    "pickupsite_flag",
)

DELIVERY_FACT_COLUMNS = (
    "waybill",
    "site",
    "delivery_date",
    "signed_date",
    "issue_date",
    "cr",
    "delivery_volume",
    "volume_collected",
    "parcel_type",
    "shipment_type",
    "runsheet_closed",
)


def wrong_sorted(issue_parcel: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """One row per (waybill, site) ever scanned with the mis-sort issue type.

    The type must match exactly: case and spaces matter. Repeated scans, on one
    day or several, give one row. The filter is pushed into the Parquet scan and
    the de-duplication is a partial aggregate before its shuffle.
    """
    missorted = issue_parcel.where(F.col("type") == policy.missort_type)
    return distinct_per_parcel(missorted, "site").withColumn("issue_type", F.lit(policy.missort_type))


def daily_issues(issue_parcel: DataFrame) -> DataFrame:
    """One exception scan per (waybill, site, scan_date), whatever its type."""
    return distinct_per_parcel(issue_parcel, "site", "scan_date")


def _dedupe_inputs(t: Tables, policy: Policy) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signed, return and sender rows as arrival facts match them."""
    signed = t.signed.select("waybill", "site", "signed_time", "scan_date")
    returns = t.returns.select("waybill", "site", "return_time", "return_date", "pickup_site")
    sender = t.sender.select("waybill", "sender")
    if policy.dedupe_scans:
        signed = earliest_per_key(signed, ["waybill", "site"], ["signed_time", "scan_date"])
        returns = earliest_per_key(returns, ["waybill", "site"], ["return_time", "pickup_site", "return_date"])
        sender = sender.groupBy("waybill").agg(F.min("sender").alias("sender"))
    return signed, returns, sender


def arrival_matches(t: Tables, policy: Policy = DEFAULT, missorted: DataFrame | None = None) -> DataFrame:
    """Arrival rows joined to their signatures, mis-sort mark, site, returns and senders.

    One row per arrival row and combination of matching signed rows (same waybill
    and site), return rows (same waybill and site) and sender rows (same
    waybill); no match gives one row of NULLs. Columns are prefixed by source.
    """
    signed, returns, sender = _dedupe_inputs(t, policy)
    if missorted is None:
        missorted = wrong_sorted(t.issue_parcel, policy)
    a = t.arrival.select("waybill", "site_name", "arrival_date", "cod")
    s = signed.select(
        F.col("waybill").alias("s_waybill"),
        F.col("site").alias("s_site"),
        "signed_time",
        F.col("scan_date").alias("signed_date"),
    )
    w = missorted.select(F.col("waybill").alias("w_waybill"), F.col("site").alias("w_site"), "issue_type")
    si = bounded_broadcast(
        t.site.select(F.col("site").alias("site_key"), F.col("type").alias("site_type")), SITE_BROADCAST_ROWS
    )
    r = returns.select(
        F.col("waybill").alias("r_waybill"), F.col("site").alias("r_site"), "return_date", "pickup_site"
    )
    se = sender.select(F.col("waybill").alias("se_waybill"), "sender")
    return (
        a.join(se, a.waybill == se.se_waybill, "left")
        .join(s, (a.waybill == s.s_waybill) & same(a.site_name, s.s_site), "left")
        .join(w, (a.waybill == w.w_waybill) & same(a.site_name, w.w_site), "left")
        .join(si, a.site_name == si.site_key, "left")
        .join(r, (a.waybill == r.r_waybill) & same(a.site_name, r.r_site), "left")
    )


def arrival_flag_columns(policy: Policy = DEFAULT) -> dict[str, Column]:
    """The scored columns of an arrival fact, over ``arrival_matches`` rows."""
    sender_flag = rules.exempt_sender_flag(F.col("sender"), policy)
    return {
        "parcel_type": rules.arrival_parcel_type(F.col("cod")),
        "wrong_sorting_flag": rules.flag(F.col("issue_type") == policy.missort_type),
        "sasc": rules.sasc_flag(
            F.col("site_key"), F.col("site_type"), F.col("arrival_date"), F.col("signed_date"), policy
        ),
        "ontime_return": rules.ontime_return_flag(
            F.col("signed_time"), F.col("arrival_date"), F.col("return_date"), policy, exempt=sender_flag
        ),
        "sender_flag": sender_flag,
        "arrived_volume": rules.flag(F.col("waybill").isNotNull()),
        "shipment_type": rules.shipment_type(F.col("waybill"), policy),
        "return_vol": rules.flag(F.col("waybill").isNotNull() & F.col("signed_date").isNull()),
        "pickupsite_flag": rules.flag(F.col("site_name") == F.col("pickup_site")),
    }


def arrival_facts(t: Tables, policy: Policy = DEFAULT, missorted: DataFrame | None = None) -> DataFrame:
    """Score every arrival scan for same-day collection and on-time vendor return.

    Columns: waybill, arrival_date, site_name, signed_time, parcel_type,
    wrong_sorting_flag, sasc, ontime_return, sender_flag, arrived_volume,
    shipment_type, return_vol, pickupsite_flag. No key: repeats multiply.
    """
    cols = arrival_flag_columns(policy)
    m = arrival_matches(t, policy, missorted)
    out = [F.col(c) if c not in cols else cols[c].alias(c) for c in ARRIVAL_FACT_COLUMNS]
    return m.select(*out)


def delivery_matches(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Delivery rows joined to that day's issue mark, same-day signatures and amount."""
    signed = t.signed.select("waybill", "site", "signed_time", "scan_date")
    if policy.dedupe_scans:
        signed = earliest_per_key(signed, ["waybill", "site", "scan_date"], ["signed_time"])
    d = t.delivery.select("waybill", "site", "delivery_date")
    i = daily_issues(t.issue_parcel).select(
        F.col("waybill").alias("i_waybill"), F.col("site").alias("i_site"), F.col("scan_date").alias("issue_date")
    )
    s = signed.select(
        F.col("waybill").alias("s_waybill"), F.col("site").alias("s_site"), F.col("scan_date").alias("signed_date")
    )
    am = t.amount.select(F.col("waybill").alias("am_waybill"), F.col("cod").alias("amount_cod"))
    return (
        d.join(am, d.waybill == am.am_waybill, "left")
        .join(
            i, (d.waybill == i.i_waybill) & same(d.site, i.i_site) & same(d.delivery_date, i.issue_date), "left"
        )
        .join(
            s, (d.waybill == s.s_waybill) & same(d.site, s.s_site) & same(d.delivery_date, s.signed_date), "left"
        )
    )


def delivery_flag_columns(policy: Policy = DEFAULT) -> dict[str, Column]:
    collected = rules.flag(F.col("delivery_date") == F.col("signed_date"))
    return {
        "cr": collected,
        "delivery_volume": rules.flag(F.col("waybill").isNotNull()),
        "volume_collected": rules.flag(F.col("signed_date").isNotNull()),
        "parcel_type": rules.delivery_parcel_type(F.col("amount_cod")),
        "shipment_type": rules.shipment_type(F.col("waybill"), policy),
        "runsheet_closed": F.when(F.col("delivery_date") == F.col("signed_date"), F.lit(1))
        .when(F.col("delivery_date") == F.col("issue_date"), F.lit(1))
        .otherwise(F.lit(0)),
    }


def delivery_facts(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Score every delivery attempt for same-day collection and runsheet closure.

    One row per delivery row and matching same-day signature (or one row of
    NULLs). Columns: waybill, site, delivery_date, signed_date, issue_date, cr,
    delivery_volume, volume_collected, parcel_type, shipment_type, runsheet_closed.
    """
    cols = delivery_flag_columns(policy)
    m = delivery_matches(t, policy)
    out = [F.col(c) if c not in cols else cols[c].alias(c) for c in DELIVERY_FACT_COLUMNS]
    return m.select(*out)


def restrict_period(t: Tables, lo: dt.date | None, hi: dt.date | None) -> Tables:
    """Keep arrivals and delivery attempts dated in [lo, hi]; leave every other table whole.

    A bound of None leaves that side open.

    A parcel that arrived in the period may be signed for, returned or given an
    issue scan after it, and those scans still count. The date filters reach the
    Parquet scans (and prune date-partitioned folders).
    """
    arrival, delivery = t.arrival, t.delivery
    if lo is not None:
        arrival, delivery = arrival.where(F.col("arrival_date") >= F.lit(lo)), delivery.where(F.col("delivery_date") >= F.lit(lo))
    if hi is not None:
        arrival, delivery = arrival.where(F.col("arrival_date") <= F.lit(hi)), delivery.where(F.col("delivery_date") <= F.lit(hi))
    return t.with_tables(arrival=arrival, delivery=delivery)


def known_on(t: Tables, day: dt.date) -> Tables:
    """The tables as they stood at the end of ``day``: no later scans; senders, sites and amounts whole."""
    return t.with_tables(
        arrival=t.arrival.where(F.col("arrival_date") <= F.lit(day)),
        delivery=t.delivery.where(F.col("delivery_date") <= F.lit(day)),
        signed=t.signed.where(F.col("scan_date") <= F.lit(day)),
        issue_parcel=t.issue_parcel.where(F.col("scan_date") <= F.lit(day)),
        returns=t.returns.where(F.col("return_date") <= F.lit(day)),
    )
