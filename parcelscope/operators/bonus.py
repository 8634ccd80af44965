"""Daily KPI counts per site and the bonus ledger priced from them.

Every KPI is a ratio of two sums over a population of fact rows, per site and
day. The ledger is built in one pass per fact set: arrival facts are grouped
once by (site, arrival day) with conditional sums for the SASC and vendor
return KPIs, delivery facts once by (site, delivery day) for the COD, prepaid
and open-runsheet KPIs. Each grouped row then expands into one ledger row per
KPI whose population is non-empty. Grouping is partial-then-final, so a busy
site costs one pre-aggregated row per task, never a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.policy import COD, DEFAULT, KPI_LABELS, OPEN_RUNSHEET, PREPAID, SASC, VENDOR_RETURN, Policy

LEDGER_COLUMNS = ("kpi", "site", "kpi_date", "bonus_volume", "rate", "payable")
COUNT_COLUMNS = ("kpi", "site", "kpi_date", "hits", "total", "bonus_volume")

ARRIVAL_KPIS = (SASC, VENDOR_RETURN)
DELIVERY_KPIS = (COD, PREPAID, OPEN_RUNSHEET)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("long")


# ---- populations ---------------------------------------------------------


def sasc_population(policy: Policy = DEFAULT) -> Column:
    """Arrival facts scored for SASC: not mis-sorted, standard, not at their pickup site."""
    return (F.col("wrong_sorting_flag") != 1) & (F.col("shipment_type") == "STANDARD") & (F.col("pickupsite_flag") != 1)


def return_population(policy: Policy = DEFAULT) -> Column:
    """Arrival facts scored for vendor return: unsigned standard parcels of ordinary senders.

    With ``policy.exempt_hold_days`` exempt senders stay in and are measured
    against their own hold period.
    """
    cond = (F.col("shipment_type") != "ECONOMY") & F.col("signed_time").isNull()
    if policy.exempt_hold_days is None:
        cond = cond & (F.col("sender_flag") != 1)
    return cond


def collection_population(policy: Policy = DEFAULT) -> Column:
    """Delivery facts scored for the daily collection rate: standard parcels."""
    return F.col("shipment_type") == "STANDARD"


def prepaid_standard() -> Column:
    """Delivery facts that form the open-runsheet pay base."""
    return (F.col("parcel_type") == "Prepaid") & (F.col("shipment_type") == "STANDARD")


# ---- counts --------------------------------------------------------------


def _expand(grouped: DataFrame, entries: Sequence[tuple[str, Column, Column, Column, Column]]) -> DataFrame:
    """Turn one grouped row into one (kpi, hits, total, bonus_volume) row per non-empty KPI."""
    structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            hits.cast("long").alias("hits"),
            total.cast("long").alias("total"),
            volume.cast("long").alias("bonus_volume"),
            present.alias("present"),
        )
        for kpi, hits, total, volume, present in entries
    ]
    return (
        grouped.select("site", "kpi_date", F.inline(F.array(*structs)))
        .where(F.col("present"))
        .select(*COUNT_COLUMNS)
    )


def arrival_sums(arrival_facts: DataFrame, policy: Policy = DEFAULT, kpis: Sequence[str] = ARRIVAL_KPIS) -> DataFrame:
    """Additive SASC and vendor-return sums per site and arrival day.

    Columns: site, kpi_date and, per requested KPI, the population size (n_),
    the hits (h_) and the prepaid hits that earn pay (v_). The sums add up over
    any split of the fact rows, which is what lets a stream maintain them.
    """
    unknown = set(kpis) - set(ARRIVAL_KPIS)
    if unknown:
        raise ValueError(f"not arrival KPIs: {sorted(unknown)}")
    sasc_pop = sasc_population(policy)
    ret_pop = return_population(policy)
    prepaid = F.col("parcel_type") == "Prepaid"
    facts = arrival_facts
    if len(kpis) == 1:
        facts = facts.where(sasc_pop if kpis[0] == SASC else ret_pop)
    aggs = []
    if SASC in kpis:
        aggs += [
            _count_if(sasc_pop).alias("n_sasc"),
            _sum_if(sasc_pop, F.col("sasc")).alias("h_sasc"),
            _count_if(sasc_pop & prepaid & (F.col("sasc") == 1)).alias("v_sasc"),
        ]
    if VENDOR_RETURN in kpis:
        aggs += [
            _count_if(ret_pop).alias("n_ret"),
            _sum_if(ret_pop, F.col("ontime_return")).alias("h_ret"),
            _count_if(ret_pop & prepaid & (F.col("ontime_return") == 1)).alias("v_ret"),
        ]
    return facts.groupBy(F.col("site_name").alias("site"), F.col("arrival_date").alias("kpi_date")).agg(*aggs)


def arrival_counts_from_sums(sums: DataFrame) -> DataFrame:
    """KPI count rows from ``arrival_sums``; a KPI with an empty population gives no row."""
    entries = []
    if "n_sasc" in sums.columns:
        entries.append((SASC, F.col("h_sasc"), F.col("n_sasc"), F.col("v_sasc"), F.col("n_sasc") > 0))
    if "n_ret" in sums.columns:
        entries.append((VENDOR_RETURN, F.col("h_ret"), F.col("n_ret"), F.col("v_ret"), F.col("n_ret") > 0))
    return _expand(sums, entries)


def arrival_kpi_counts(
    arrival_facts: DataFrame, policy: Policy = DEFAULT, kpis: Sequence[str] = ARRIVAL_KPIS
) -> DataFrame:
    """SASC and vendor-return hits, totals and bonus volumes per site and arrival day."""
    return arrival_counts_from_sums(arrival_sums(arrival_facts, policy, kpis))


def delivery_sums(delivery_facts: DataFrame, policy: Policy = DEFAULT, kpis: Sequence[str] = DELIVERY_KPIS) -> DataFrame:
    """Additive COD, prepaid and open-runsheet sums per site and delivery day.

    n_cod/h_cod and n_pre/h_pre are standard COD and prepaid attempts and
    collections; n_all/h_or all attempts and closed ones.
    """
    unknown = set(kpis) - set(DELIVERY_KPIS)
    if unknown:
        raise ValueError(f"not delivery KPIs: {sorted(unknown)}")
    std = collection_population(policy)
    cod = std & (F.col("parcel_type") == "COD")
    pre = std & (F.col("parcel_type") == "Prepaid")
    facts = delivery_facts
    if OPEN_RUNSHEET not in kpis:
        facts = facts.where(std)
    aggs = []
    if COD in kpis:
        aggs += [_count_if(cod).alias("n_cod"), _sum_if(cod, F.col("cr")).alias("h_cod")]
    if PREPAID in kpis or OPEN_RUNSHEET in kpis:
        aggs += [_count_if(pre).alias("n_pre"), _sum_if(pre, F.col("cr")).alias("h_pre")]
    if OPEN_RUNSHEET in kpis:
        aggs += [F.count(F.lit(1)).cast("long").alias("n_all"), F.sum("runsheet_closed").cast("long").alias("h_or")]
    return facts.groupBy("site", F.col("delivery_date").alias("kpi_date")).agg(*aggs)


def delivery_counts_from_sums(sums: DataFrame, kpis: Sequence[str] = DELIVERY_KPIS) -> DataFrame:
    """KPI count rows of ``kpis`` from ``delivery_sums``.

    The open-runsheet bonus volume is the day's standard prepaid collections:
    NULL when the site had no standard prepaid attempt that day, 0 when it had
    some but collected none.
    """
    entries = []
    if COD in kpis:
        entries.append((COD, F.col("h_cod"), F.col("n_cod"), F.col("h_cod"), F.col("n_cod") > 0))
    if PREPAID in kpis:
        entries.append((PREPAID, F.col("h_pre"), F.col("n_pre"), F.col("h_pre"), F.col("n_pre") > 0))
    if OPEN_RUNSHEET in kpis:
        base = F.when(F.col("n_pre") > 0, F.col("h_pre"))
        entries.append((OPEN_RUNSHEET, F.col("h_or"), F.col("n_all"), base, F.col("n_all") > 0))
    return _expand(sums, entries)


def delivery_kpi_counts(
    delivery_facts: DataFrame, policy: Policy = DEFAULT, kpis: Sequence[str] = DELIVERY_KPIS
) -> DataFrame:
    """COD, prepaid and open-runsheet hits, totals and bonus volumes per site and day."""
    return delivery_counts_from_sums(delivery_sums(delivery_facts, policy, kpis), kpis)


def kpi_counts(arrival_facts: DataFrame, delivery_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Hits, totals and bonus volumes of all five KPIs per site and day, stacked."""
    return arrival_kpi_counts(arrival_facts, policy).unionByName(delivery_kpi_counts(delivery_facts, policy))


# ---- pricing -------------------------------------------------------------


def target_columns(policy: Policy = DEFAULT) -> tuple[Column, Column]:
    """The target (whole percent) and unit pay of the row's ``kpi`` column."""
    target = F.lit(None).cast("int")
    unit = F.lit(None).cast("int")
    for kpi in KPI_LABELS:
        t = policy.target(kpi)
        target = F.when(F.col("kpi") == kpi, F.lit(t.pct)).otherwise(target)
        unit = F.when(F.col("kpi") == kpi, F.lit(t.unit_pay)).otherwise(unit)
    return target, unit


def price(counts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Ledger rows from KPI counts: 4-place rate and target-gated pay.

    rate is hits/total rounded half away from zero to 4 places; the gate rounds
    the same exact fraction to 2 places and compares it with the target.
    """
    target, unit = target_columns(policy)
    return counts.select(
        "kpi",
        "site",
        "kpi_date",
        F.col("bonus_volume").cast("long").alias("bonus_volume"),
        rules.rounded_rate(F.col("hits"), F.col("total")).alias("rate"),
        rules.payout(F.col("hits"), F.col("total"), target, F.col("bonus_volume"), unit).alias("payable"),
    )


def sasc_bonus(arrival_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Daily same-day arrival-versus-collection rate and bonus per site."""
    return price(arrival_kpi_counts(arrival_facts, policy, [SASC]), policy)


def vendor_return_bonus(arrival_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Daily on-time vendor return rate and bonus per site, by arrival day."""
    return price(arrival_kpi_counts(arrival_facts, policy, [VENDOR_RETURN]), policy)


def collection_bonus(delivery_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Daily collection rate and bonus per site, for COD and prepaid standard parcels."""
    return price(delivery_kpi_counts(delivery_facts, policy, [COD, PREPAID]), policy)


def open_runsheet_bonus(delivery_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Daily share of attempts closed by a signature or issue scan, and its bonus."""
    return price(delivery_kpi_counts(delivery_facts, policy, [OPEN_RUNSHEET]), policy)


def bonus_ledger(arrival_facts: DataFrame, delivery_facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The daily bonus ledger: up to five KPI rows per site and day.

    Each fact set is aggregated once; the result equals stacking
    ``sasc_bonus``, ``vendor_return_bonus``, ``collection_bonus`` and
    ``open_runsheet_bonus``.
    """
    return price(kpi_counts(arrival_facts, delivery_facts, policy), policy)


def prepaid_collected(delivery_facts: DataFrame) -> DataFrame:
    """Standard prepaid parcels collected per site and day, the open-runsheet pay base."""
    return (
        delivery_facts.where(prepaid_standard())
        .groupBy("site", "delivery_date")
        .agg(F.sum("cr").cast("long").alias("prepaid_collected"))
    )


def kpi_daily_rates(counts: DataFrame) -> DataFrame:
    """Unrounded hits, totals and rate of every KPI per site and day, without pay."""
    return counts.select(
        "kpi", "site", "kpi_date", "hits", "total", (F.col("hits") / F.col("total")).cast("double").alias("rate")
    )
