"""Operational reports on parcels and sites built from the scan tables.

Per-parcel summaries are computed by tagging each table's scans with their
kind, stacking them and grouping once by waybill, so each parcel's scans meet in
one task without joining the tables to each other. Per-site reports are
partial-then-final aggregates, so a busy site is pre-aggregated in every task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators import facts
from parcelscope.operators.bonus import collection_population, return_population, sasc_population
from parcelscope.operators.common import bounded_broadcast
from parcelscope.operators.quality import squash_spaces
from parcelscope.policy import DEFAULT, Policy
from parcelscope.sources.tables import Tables

SITE_LOOKUP_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _count() -> Column:
    return F.count(F.lit(1)).cast("long")


def _has(kind: str) -> Column:
    return F.max(F.when(F.col("kind") == kind, 1).otherwise(0)) == 1


def site_type_label(site_key: Column, site_type: Column) -> Column:
    """The site's type, 'NONE' when it has none, 'MISSING' when the site is not on record."""
    return F.when(site_key.isNull(), F.lit("MISSING")).when(site_type.isNull(), F.lit("NONE")).otherwise(site_type)


# ---- per site and day ------------------------------------------------------


def site_daily_volumes(t: Tables) -> DataFrame:
    """Arrivals, attempts, signatures, returns and exception scans per site and day (raw rows)."""
    sources = [
        ("arrivals", t.arrival, "site_name", "arrival_date"),
        ("attempts", t.delivery, "site", "delivery_date"),
        ("signatures", t.signed, "site", "scan_date"),
        ("returns", t.returns, "site", "return_date"),
        ("issues", t.issue_parcel, "site", "scan_date"),
    ]
    names = [s[0] for s in sources]
    parts = []
    for name, df, site, day in sources:
        counted = df.groupBy(F.col(site).alias("site"), F.col(day).alias("day")).agg(_count().alias(name))
        parts.append(counted.select("site", "day", *[F.col(n) if n == name else F.lit(0).cast("long").alias(n) for n in names]))
    return _union(parts).groupBy("site", "day").agg(*[F.sum(n).cast("long").alias(n) for n in names])


def issue_type_breakdown(issue_parcel: DataFrame) -> DataFrame:
    """Exception scans per site and day by normalised label (case and spacing ignored)."""
    label = F.lower(squash_spaces(F.col("type")))
    return issue_parcel.groupBy("site", "scan_date", label.alias("issue_type")).agg(
        _count().alias("scans"), F.countDistinct("waybill").cast("long").alias("parcels")
    )


def cod_cash_collected(t: Tables) -> DataFrame:
    """Cash on delivery collected per site and day: distinct collected COD attempts and their cash due."""
    attempts = t.delivery.select("waybill", "site", "delivery_date").distinct()
    signed = t.signed.select("waybill", "site", F.col("scan_date").alias("delivery_date")).distinct()
    cash = t.amount.where(F.col("cod") > 0).select("waybill", "cod")
    return (
        attempts.join(signed, ["waybill", "site", "delivery_date"], "left_semi")
        .join(cash, "waybill")
        .groupBy("site", F.col("delivery_date").alias("day"))
        .agg(_count().alias("cod_parcels"), F.sum("cod").cast("double").alias("cod_amount"))
    )


def open_runsheet_items(t: Tables) -> DataFrame:
    """Delivery attempts with no signature and no issue scan at that site on that day."""
    closers = _union(
        [
            t.signed.select("waybill", "site", F.col("scan_date").alias("delivery_date")),
            t.issue_parcel.select("waybill", "site", F.col("scan_date").alias("delivery_date")),
        ]
    ).distinct()
    return t.delivery.select("waybill", "site", "delivery_date", "delivery_time").join(
        closers, ["waybill", "site", "delivery_date"], "left_anti"
    )


def first_attempt_success(t: Tables) -> DataFrame:
    """Share of parcels signed for on their first attempt, per site and day of that attempt."""
    first = t.delivery.groupBy("waybill", "site").agg(F.min("delivery_date").alias("day"))
    signed = t.signed.select("waybill", "site", F.col("scan_date").alias("day")).distinct().withColumn("hit", F.lit(1))
    return (
        first.join(signed, ["waybill", "site", "day"], "left")
        .groupBy("site", "day")
        .agg(_count().alias("parcels"), F.sum(F.coalesce("hit", F.lit(0))).cast("long").alias("signed_first"))
        .withColumn("rate", (F.col("signed_first") / F.col("parcels")).cast("double"))
    )


def rolling_7day_collection_rate(delivery_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Trailing seven-calendar-day collection rate of standard parcels per site.

    Facts are first reduced to one row per site and day; the window then runs
    over days, so its partitions are one site's calendar, however busy the site.
    """
    daily = (
        delivery_facts.where(collection_population(policy))
        .groupBy("site", F.col("delivery_date").alias("day"))
        .agg(_count().alias("attempts"), F.sum("cr").cast("long").alias("collected"))
    )
    w = Window.partitionBy("site").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "site",
        "day",
        F.sum("attempts").over(w).cast("long").alias("window_attempts"),
        F.sum("collected").over(w).cast("long").alias("window_collected"),
    ).withColumn("rate7", (F.col("window_collected") / F.col("window_attempts")).cast("double"))


def cod_value_band_collection(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Same-day collection of standard COD attempts by cash-due band and month."""
    cols = facts.delivery_flag_columns(policy)
    m = facts.delivery_matches(t, policy).select(
        "delivery_date", "amount_cod", *[cols[c].alias(c) for c in ("cr", "parcel_type", "shipment_type")]
    )
    cod = F.col("amount_cod")
    band = (
        F.when(cod < 5000, "<5000").when(cod < 20000, "5000-19999").when(cod < 50000, "20000-49999").otherwise("50000+")
    )
    return (
        m.where(collection_population(policy) & (F.col("parcel_type") == "COD") & cod.isNotNull())
        .groupBy(band.alias("band"), rules.month_of(F.col("delivery_date")).alias("month"))
        .agg(_count().alias("attempts"), F.sum("cr").cast("long").alias("collected"))
        .withColumn("rate", (F.col("collected") / F.col("attempts")).cast("double"))
    )


def missort_rate_by_site(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Share of each site's arriving parcels that were mis-sorted there, exact and lenient label."""
    lenient = F.lower(F.trim(F.col("type"))) == policy.missort_type.lower()
    marks = (
        t.issue_parcel.where(lenient)
        .groupBy("waybill", "site")
        .agg(F.max(rules.flag(F.col("type") == policy.missort_type)).alias("exact"))
    )
    arrivals = t.arrival.select("waybill", F.col("site_name").alias("site"), F.col("arrival_date").alias("day")).distinct()
    return (
        arrivals.join(marks, ["waybill", "site"], "left")
        .groupBy("site", "day")
        .agg(
            _count().alias("arrivals"),
            F.sum(F.coalesce("exact", F.lit(0))).cast("long").alias("missorted"),
            F.sum(F.when(F.col("exact").isNotNull(), 1).otherwise(0)).cast("long").alias("missorted_any_case"),
        )
        .withColumn("rate", (F.col("missorted") / F.col("arrivals")).cast("double"))
    )


def missort_reroutes(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Flows of mis-sorted parcels from the wrong site to the site where they next arrived.

    Each mis-sorted (waybill, site) is matched only with the same parcel's other
    arrivals, a handful of rows per waybill.
    """
    missorted = facts.wrong_sorted(t.issue_parcel, policy).select("waybill", F.col("site").alias("from_site"))
    first_there = t.arrival.groupBy("waybill", F.col("site_name").alias("from_site")).agg(
        F.min("arrival_date").alias("d")
    )
    origins = missorted.join(first_there, ["waybill", "from_site"])
    later = t.arrival.select(
        F.col("waybill").alias("l_waybill"), "site_name", "arrival_date", "arrival_time"
    )
    nxt = (
        origins.join(
            later,
            (origins.waybill == later.l_waybill)
            & (later.site_name != origins.from_site)
            & (later.arrival_date >= origins.d),
        )
        .groupBy("waybill", "from_site")
        .agg(F.min(F.struct("arrival_date", "arrival_time", "site_name")).alias("next"))
        .select("waybill", "from_site", F.col("next.site_name").alias("to_site"))
    )
    return (
        origins.join(nxt, ["waybill", "from_site"], "left")
        .groupBy("from_site", "to_site")
        .agg(_count().alias("parcels"))
    )


def weekday_sla_profile(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Same-day collection rate of the SASC population by ISO weekday of arrival and site type."""
    cols = facts.arrival_flag_columns(policy)
    m = facts.arrival_matches(t, policy).select(
        "arrival_date",
        site_type_label(F.col("site_key"), F.col("site_type")).alias("site_type"),
        *[cols[c].alias(c) for c in ("sasc", "wrong_sorting_flag", "shipment_type", "pickupsite_flag")],
    )
    return (
        m.where(sasc_population(policy))
        .groupBy("site_type", rules.iso_weekday(F.col("arrival_date")).alias("weekday"))
        .agg(_count().alias("arrivals"), F.sum("sasc").cast("long").alias("on_time"))
        .withColumn("rate", (F.col("on_time") / F.col("arrivals")).cast("double"))
    )


# ---- per parcel -------------------------------------------------------------


def _scan_events(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Every scan as (waybill, kind, site, day); with ``as_of`` only scans dated up to it."""
    parts = [
        t.arrival.select("waybill", F.lit("arrival").alias("kind"), F.col("site_name").alias("site"), F.col("arrival_date").alias("day")),
        t.delivery.select("waybill", F.lit("attempt").alias("kind"), "site", F.col("delivery_date").alias("day")),
        t.signed.select("waybill", F.lit("signed").alias("kind"), "site", F.col("scan_date").alias("day")),
        t.returns.select("waybill", F.lit("returned").alias("kind"), "site", F.col("return_date").alias("day")),
        t.issue_parcel.select("waybill", F.lit("issue").alias("kind"), "site", F.col("scan_date").alias("day")),
    ]
    if as_of is not None:
        parts = [p.where(F.col("day") <= F.lit(as_of)) for p in parts]
    return _union(parts)


def parcel_lifecycle(t: Tables) -> DataFrame:
    """One line per arrived parcel: first arrival, sites, attempts, signature, return, exceptions."""
    def places(kind: str, *what: str) -> Column:
        """The distinct places, or places and days, of a parcel's scans of one kind."""
        return F.size(F.collect_set(F.when(F.col("kind") == kind, F.struct(*what)))).cast("long")

    # Few scans share a parcel, so they move as they are and are then summed up in one aggregate.
    per_parcel = _scan_events(t).repartition("waybill").groupBy("waybill").agg(
        _has("arrival").alias("arrived"),
        F.min(F.when(F.col("kind") == "arrival", F.col("day"))).alias("first_arrival_date"),
        F.size(F.collect_set(F.when(F.col("kind") == "arrival", F.col("site")))).cast("long").alias("arrival_sites"),
        places("attempt", "site", "day").alias("attempts"),
        F.min(F.when(F.col("kind") == "signed", F.col("day"))).alias("first_signed_date"),
        F.min(F.when(F.col("kind") == "returned", F.col("day"))).alias("first_return_date"),
        places("issue", "site", "day").alias("issue_days"),
    )
    return per_parcel.where("arrived").select(
        "waybill",
        "first_arrival_date",
        "arrival_sites",
        "attempts",
        "first_signed_date",
        "first_return_date",
        "issue_days",
        F.when(F.col("first_signed_date").isNotNull(), "signed")
        .when(F.col("first_return_date").isNotNull(), "returned")
        .otherwise("open")
        .alias("final_state"),
    )


def current_parcel_status(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Status of every parcel that arrived by ``as_of``, from scans dated up to that day."""
    per_parcel = _scan_events(t, as_of).groupBy("waybill").agg(
        _has("arrival").alias("arrived"),
        _has("signed").alias("signed"),
        _has("returned").alias("returned"),
        _has("attempt").alias("attempted"),
        F.max("day").alias("last_event_date"),
    )
    status = (
        F.when(F.col("signed"), "signed")
        .when(F.col("returned"), "returned")
        .when(F.col("attempted"), "attempted")
        .otherwise("at_site")
    )
    return per_parcel.where("arrived").select("waybill", status.alias("status"), "last_event_date")


def signature_lag_histogram(t: Tables) -> DataFrame:
    """Arrivals per site, month and bucket of days from arrival to first signature at that site."""
    arrivals = t.arrival.select("waybill", "site_name", "arrival_date").distinct()
    first = t.signed.groupBy("waybill", F.col("site").alias("site_name")).agg(F.min("scan_date").alias("first_signed"))
    lag = F.datediff(F.col("first_signed"), F.col("arrival_date"))
    bucket = (
        F.when(F.col("first_signed").isNull(), "unsigned")
        .when(lag < 0, "before")
        .when(lag <= 3, lag.cast("string"))
        .when(lag <= 7, "4-7")
        .otherwise("8+")
    )
    return (
        arrivals.join(first, ["waybill", "site_name"], "left")
        .groupBy(F.col("site_name").alias("site"), rules.month_of(F.col("arrival_date")).alias("month"), bucket.alias("bucket"))
        .agg(_count().alias("arrivals"))
    )


def sla_breach_list(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """SASC-population arrivals none of whose fact rows met the SLA, with their first signature day."""
    cols = facts.arrival_flag_columns(policy)
    m = facts.arrival_matches(t, policy).select(
        "waybill", "site_name", "arrival_date", "signed_date",
        *[cols[c].alias(c) for c in ("sasc", "wrong_sorting_flag", "shipment_type", "pickupsite_flag")],
    )
    return (
        m.where(sasc_population(policy))
        .groupBy("waybill", F.col("site_name").alias("site"), "arrival_date")
        .agg(F.max("sasc").alias("best"), F.min("signed_date").alias("first_signed_date"))
        .where(F.col("best") == 0)
        .drop("best")
    )


def late_return_list(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Unsigned vendor-return-population arrivals not returned within the allowance."""
    cols = facts.arrival_flag_columns(policy)
    m = facts.arrival_matches(t, policy).select(
        "waybill", "site_name", "arrival_date", "signed_time", "return_date",
        *[cols[c].alias(c) for c in ("ontime_return", "sender_flag", "shipment_type")],
    )
    return (
        m.where(return_population(policy))
        .groupBy("waybill", F.col("site_name").alias("site"), "arrival_date")
        .agg(F.max("ontime_return").alias("best"), F.min("return_date").alias("first_return_date"))
        .where(F.col("best") == 0)
        .select(
            "waybill",
            "site",
            "arrival_date",
            "first_return_date",
            F.datediff("first_return_date", "arrival_date").cast("int").alias("days_to_return"),
        )
    )


def parcel_sla_audit_trail(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Every arrival fact row with the reasons behind its two scored flags, for disputes.

    One row per arrival fact row (repeats multiply exactly as the facts do), in
    the same join plan as the facts, so a site disputing a parcel sees the very
    row that was paid or not. Columns: waybill, site, arrival_date, site_type
    ('MISSING' for a site not on record), signed_date, sign_lag_days, in_sasc_kpi,
    sasc, sasc_reason, sender, sender_flag, return_date, return_lag_days,
    in_return_kpi, ontime_return, return_reason. The ``in_*_kpi`` columns say
    whether the row counts toward that KPI at all (mis-sorted, economy and
    pickup-site parcels are left out of SASC; signed, economy and exempt-sender
    parcels out of vendor return).
    """
    cols = facts.arrival_flag_columns(policy)
    m = facts.arrival_matches(t, policy).select(
        "waybill",
        "site_name",
        "arrival_date",
        "site_key",
        "site_type",
        "signed_time",
        "signed_date",
        "sender",
        "return_date",
        *[cols[c].alias(c) for c in ("sasc", "ontime_return", "sender_flag", "wrong_sorting_flag", "shipment_type", "pickupsite_flag")],
        rules.sasc_reason(F.col("site_key"), F.col("site_type"), F.col("arrival_date"), F.col("signed_date"), policy).alias(
            "sasc_reason"
        ),
    )
    return m.select(
        "waybill",
        F.col("site_name").alias("site"),
        "arrival_date",
        site_type_label(F.col("site_key"), F.col("site_type")).alias("site_type"),
        "signed_date",
        F.datediff("signed_date", "arrival_date").cast("int").alias("sign_lag_days"),
        rules.flag(sasc_population(policy)).alias("in_sasc_kpi"),
        "sasc",
        "sasc_reason",
        "sender",
        "sender_flag",
        "return_date",
        F.datediff("return_date", "arrival_date").cast("int").alias("return_lag_days"),
        rules.flag(return_population(policy)).alias("in_return_kpi"),
        "ontime_return",
        rules.return_reason(
            F.col("signed_time"), F.col("arrival_date"), F.col("return_date"), policy, exempt=F.col("sender_flag")
        ).alias("return_reason"),
    )


def return_backlog_aging(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Parcels still at a site on ``as_of`` (neither signed for nor returned there), by age bucket."""
    held = (
        t.arrival.where(F.col("arrival_date") <= F.lit(as_of))
        .groupBy("waybill", F.col("site_name").alias("site"))
        .agg(F.min("arrival_date").alias("first_arrival"))
    )
    cleared = _union(
        [
            t.signed.where(F.col("scan_date") <= F.lit(as_of)).select("waybill", "site"),
            t.returns.where(F.col("return_date") <= F.lit(as_of)).select("waybill", "site"),
        ]
    ).distinct()
    age = F.datediff(F.lit(as_of), F.col("first_arrival"))
    bucket = F.when(age <= 7, "0-7").when(age <= 14, "8-14").when(age <= 30, "15-30").otherwise("31+")
    return (
        held.join(cleared, ["waybill", "site"], "left_anti")
        .groupBy("site", bucket.alias("bucket"))
        .agg(_count().alias("parcels"))
    )


def exempt_sender_holds(
    t: Tables, as_of: dt.date = DEFAULT.as_of, hold_days: int = 30, policy: Policy = DEFAULT
) -> DataFrame:
    """Exempt senders' parcels held beyond their hold on ``as_of``: no signature or return by then."""
    # The least exempt name per parcel, taken as the least position in the
    # names' code-point order so the aggregate stays a hash aggregate.
    ordered = sorted(policy.exempt_senders)
    position = F.array_position(F.array(*[F.lit(n) for n in ordered]), F.col("sender"))
    exempt = (
        t.sender.where(F.col("sender").isin(*policy.exempt_senders))
        .groupBy("waybill")
        .agg(F.min(position).alias("position"))
        .select("waybill", F.element_at(F.array(*[F.lit(n) for n in ordered]), F.col("position").cast("int")).alias("sender"))
    )
    first = (
        t.arrival.where(F.col("arrival_date") <= F.lit(as_of))
        .groupBy("waybill")
        .agg(F.min("arrival_date").alias("first_arrival_date"))
    )
    cleared = _union(
        [
            t.signed.where(F.col("scan_date") <= F.lit(as_of)).select("waybill"),
            t.returns.where(F.col("return_date") <= F.lit(as_of)).select("waybill"),
        ]
    ).distinct()
    return (
        exempt.join(first, "waybill")
        .join(cleared, "waybill", "left_anti")
        .withColumn("days_held", F.datediff(F.lit(as_of), F.col("first_arrival_date")).cast("int"))
        .where(F.col("days_held") > hold_days)
        .select("waybill", "sender", "first_arrival_date", "days_held")
    )


def sender_scorecard(t: Tables) -> DataFrame:
    """Monthly delivery and return outcome per vendor, by the month of each parcel's first arrival."""
    outcome = (
        _union(
            [
                t.arrival.select("waybill", F.lit("arrival").alias("kind"), F.col("arrival_date").alias("day")),
                t.signed.select("waybill", F.lit("signed").alias("kind"), F.lit(None).cast("date").alias("day")),
                t.returns.select("waybill", F.lit("returned").alias("kind"), F.lit(None).cast("date").alias("day")),
            ]
        )
        .groupBy("waybill")
        .agg(
            _has("arrival").alias("arrived"),
            F.min(F.when(F.col("kind") == "arrival", F.col("day"))).alias("first_arrival"),
            _has("signed").alias("signed"),
            _has("returned").alias("returned"),
        )
        .where("arrived")
    )
    pairs = t.sender.select("sender", "waybill").distinct()
    return (
        pairs.join(outcome, "waybill")
        .groupBy("sender", rules.month_of(F.col("first_arrival")).alias("month"))
        .agg(
            _count().alias("parcels"),
            F.sum(rules.flag(F.col("signed"))).cast("long").alias("signed"),
            F.sum(rules.flag(F.col("returned") & ~F.col("signed"))).cast("long").alias("returned"),
        )
        .withColumn("signed_rate", (F.col("signed") / F.col("parcels")).cast("double"))
    )


def site_type_labels(site: DataFrame, sites: DataFrame) -> DataFrame:
    """(site, site_type) for each name in ``sites``: its type, 'NONE' or 'MISSING'."""
    lookup = bounded_broadcast(site.select(F.col("site").alias("site_key"), F.col("type").alias("site_type")), SITE_LOOKUP_ROWS)
    return sites.join(lookup, sites.site == lookup.site_key, "left").select(
        "site", site_type_label(F.col("site_key"), F.col("site_type")).alias("site_type")
    )
