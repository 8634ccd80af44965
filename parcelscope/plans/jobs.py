"""Runnable jobs: each reads the eight tables under a location and returns a DataFrame.

Every job takes ``(spark, location)``, where ``location`` holds the tables as
``<location>/<table>.parquet``, and accepts keyword options (a ``Policy``,
parameters such as ``as_of``). Jobs whose purpose is to publish a table write
it under the session's shared folder (``spark.checkpoint.dir``) and return the
written table.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import (
    approx,
    bonus,
    corrections,
    dependencies,
    facts,
    kpi_views,
    models,
    operations,
    outcomes,
    quality,
    rank_intervals,
    ranking,
    repairs,
    sharing,
    tracking,
    visits,
)
from parcelscope.policy import DEFAULT, Policy, Target
from parcelscope.session import publish, run_dir, shared_dir, write_copy
from parcelscope.sources.bucketed import write_bucketed
from parcelscope.sources.tables import TABLE_ATTRS, Tables, load_tables, table_path


def output_dir(
    spark: SparkSession, location: str, policy: Policy = DEFAULT, lo: dt.date | None = None, hi: dt.date | None = None
) -> str:
    """Where jobs over ``location`` publish their tables: a sub-folder per non-default policy and per period."""
    root = run_dir(spark, location, None if policy == DEFAULT else policy)
    return root if lo is None and hi is None else f"{root}/period-{lo or 'start'}-to-{hi or 'end'}"


def _facts(t: Tables, policy: Policy) -> tuple[DataFrame, DataFrame]:
    return facts.arrival_facts(t, policy), facts.delivery_facts(t, policy)


# ---- facts and staging ----------------------------------------------------


def arrival_facts(
    spark: SparkSession, location: str, policy: Policy = DEFAULT, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Score every arrival, or those dated in [lo, hi], and publish the arrival facts table."""
    t = facts.restrict_period(load_tables(spark, location), lo, hi)
    return publish(facts.arrival_facts(t, policy), f"{output_dir(spark, location, policy, lo, hi)}/arrival_facts", day="arrival_date")


def delivery_facts(
    spark: SparkSession, location: str, policy: Policy = DEFAULT, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Score every delivery attempt, or those dated in [lo, hi], and publish the delivery facts table."""
    t = facts.restrict_period(load_tables(spark, location), lo, hi)
    return publish(facts.delivery_facts(t, policy), f"{output_dir(spark, location, policy, lo, hi)}/delivery_facts", day="delivery_date")


def wrong_sorted(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Write the set of parcels mis-sorted at a site once, for later jobs on the same input and rules."""
    missorted = facts.wrong_sorted(load_tables(spark, location).issue_parcel, policy)
    return publish(missorted, f"{output_dir(spark, location, policy)}/missorted_parcels")


def daily_issues(spark: SparkSession, location: str) -> DataFrame:
    """One exception scan per parcel, site and day."""
    return facts.daily_issues(load_tables(spark, location).issue_parcel)


# ---- daily bonus ----------------------------------------------------------


def sasc_bonus(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return bonus.sasc_bonus(facts.arrival_facts(t, policy), policy)


def vendor_return_bonus(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return bonus.vendor_return_bonus(facts.arrival_facts(t, policy), policy)


def collection_bonus(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return bonus.collection_bonus(facts.delivery_facts(t, policy), policy)


def open_runsheet_bonus(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return bonus.open_runsheet_bonus(facts.delivery_facts(t, policy), policy)


def prepaid_collected(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return bonus.prepaid_collected(facts.delivery_facts(t, policy))


def ledger_of(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """The daily ledger over a table bundle, each fact set built once."""
    af, df = _facts(t, policy)
    return bonus.bonus_ledger(af, df, policy)


def bonus_ledger(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Build the daily bonus ledger and publish it as the ledger table."""
    ledger = ledger_of(load_tables(spark, location), policy)
    return publish(ledger, f"{output_dir(spark, location, policy)}/bonus_ledger")


def bonus_ledger_bucketed(spark: SparkSession, location: str, policy: Policy = DEFAULT, buckets: int = 64) -> DataFrame:
    """Store the scan tables by waybill, and build the daily ledger from them without moving a scan."""
    root = output_dir(spark, location)
    database = f"scans_{root.rsplit('/', 1)[-1]}"
    return ledger_of(write_bucketed(load_tables(spark, location), database, f"{root}/by_waybill", buckets), policy)


# ---- ledger variants ------------------------------------------------------


def delivery_sla_weekend(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """SASC ledger rows with Saturday arrivals at type-D2 sites due on Monday."""
    p = policy.with_(weekend_by_site_type=True)
    return bonus.sasc_bonus(facts.arrival_facts(load_tables(spark, location), p), p)


def pending_return_grace(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of, policy: Policy = DEFAULT
) -> DataFrame:
    """Vendor-return rows where an unreturned parcel at most seven days old on ``as_of`` is on time."""
    p = policy.with_(pending_return_grace=True, as_of=as_of)
    return bonus.vendor_return_bonus(facts.arrival_facts(load_tables(spark, location), p), p)


def extended_hold_returns(
    spark: SparkSession, location: str, hold_days: int = 30, policy: Policy = DEFAULT
) -> DataFrame:
    """Vendor-return rows measuring exempt senders against their hold period."""
    p = policy.with_(exempt_hold_days=hold_days)
    return bonus.vendor_return_bonus(facts.arrival_facts(load_tables(spark, location), p), p)


def correction_payout_impact(
    spark: SparkSession, location: str, hold_days: int = 30, policy: Policy = DEFAULT
) -> DataFrame:
    """Monthly pay per site and KPI under the current rules and under each opt-in correction alone."""
    return corrections.correction_payout_impact(load_tables(spark, location), policy, hold_days)


def visit_pay_correction(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Each site's pay for arrivals today and if every visit counted once; publishes the scored visits."""
    t = load_tables(spark, location)
    merged = publish(visits.visit_facts(t, policy), f"{output_dir(spark, location, policy)}/visit_facts")
    return visits.visit_pay_correction(facts.arrival_facts(t, policy), merged, policy)


def correction_pay_shares(spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of, policy: Policy = DEFAULT) -> DataFrame:
    """Each site's change in pay under all four rule corrections, divided among them."""
    return corrections.correction_pay_shares(load_tables(spark, location), policy.with_(as_of=as_of))


def bonus_ledger_deduped(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """The ledger with repeated signature, return and sender rows reduced to one per join key."""
    return ledger_of(load_tables(spark, location), policy.with_(dedupe_scans=True))


def bonus_ledger_period(
    spark: SparkSession,
    location: str,
    lo: dt.date = dt.date(2023, 7, 1),
    hi: dt.date = dt.date(2023, 7, 31),
    policy: Policy = DEFAULT,
) -> DataFrame:
    """The ledger of a reporting period; later scans of the period's parcels still count."""
    t = facts.restrict_period(load_tables(spark, location), lo, hi)
    return ledger_of(t, policy)


# ---- monthly views --------------------------------------------------------


def monthly_site_bonus(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.monthly_site_bonus(ledger_of(load_tables(spark, location), policy))


def site_ranking(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.site_ranking(monthly_site_bonus(spark, location, policy))


def site_rank_intervals(spark: SparkSession, location: str, seed: int = 0, resamples: int = 200, policy: Policy = DEFAULT) -> DataFrame:
    """The monthly site ranking, with the range in which chance alone moves each rank."""
    t = load_tables(spark, location)
    out = f"{output_dir(spark, location, policy)}/rank_intervals"
    # The facts feed both the ranking and the resamples.
    af, df = (publish(f.drop("signed_date", "issue_date"), f"{out}/{name}") for name, f in zip(("arrivals", "deliveries"), _facts(t, policy)))
    ranked = ranking.site_ranking(ranking.monthly_site_bonus(bonus.bonus_ledger(af, df, policy)))
    return rank_intervals.site_rank_intervals(af, df, ranked, seed, resamples, policy)


def top_sites(spark: SparkSession, location: str, n: int = 20, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.top_sites(monthly_site_bonus(spark, location, policy), n)


def bottom_sites(spark: SparkSession, location: str, n: int = 20, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.bottom_sites(monthly_site_bonus(spark, location, policy), n)


def month_over_month_payout(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.month_over_month_payout(monthly_site_bonus(spark, location, policy))


def rank_movement(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.rank_movement(site_ranking(spark, location, policy))


def month_to_date_payout(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.month_to_date_payout(ledger_of(load_tables(spark, location), policy))


def payout_breakdown_monthly(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return ranking.payout_breakdown_monthly(ledger_of(load_tables(spark, location), policy))


# ---- KPI counts and views -------------------------------------------------


def counts_of(t: Tables, policy: Policy = DEFAULT) -> DataFrame:
    """Daily hits, totals and bonus volumes of every KPI, each fact set built once."""
    af, df = _facts(t, policy)
    return bonus.kpi_counts(af, df, policy)


def kpi_daily_rates(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return bonus.kpi_daily_rates(counts_of(load_tables(spark, location), policy))


def site_daily_scorecard(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return kpi_views.site_daily_scorecard(ledger_of(load_tables(spark, location), policy))


def site_month_kpi_rates(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return kpi_views.site_month_kpi_rates(counts_of(load_tables(spark, location), policy))


def kpi_anomalies(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return kpi_views.kpi_anomalies(ledger_of(load_tables(spark, location), policy))


def payout_target_sensitivity(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return kpi_views.payout_target_sensitivity(counts_of(load_tables(spark, location), policy), policy)


def configurable_bonus_ledger(
    spark: SparkSession, location: str, targets: dict[str, Target] | None = None, policy: Policy = DEFAULT
) -> DataFrame:
    """The ledger with caller-set target (whole percent) and unit pay per KPI label."""
    return kpi_views.configurable_ledger(counts_of(load_tables(spark, location), policy), targets, policy)


def site_type_kpi_comparison(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return kpi_views.site_type_kpi_comparison(counts_of(t, policy), t.site)


def kpi_target_streaks(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Runs of consecutive days each site met, or missed, each KPI's target."""
    return kpi_views.kpi_target_streaks(counts_of(load_tables(spark, location), policy), policy)


def target_shortfall(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Site-days that missed a KPI target, and how many more hits would have met it."""
    return kpi_views.target_shortfall(counts_of(load_tables(spark, location), policy), policy)


def site_daily_kpi_targets(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Every ledger row against a target set by its site type's pooled rate of the month before.

    The daily counts feed both the peer rates and the priced rows, so they are
    checkpointed to the shared folder once and read twice, instead of joining
    the scan tables twice.
    """
    t = load_tables(spark, location)
    shared_dir(spark)
    counts = counts_of(t, policy).checkpoint(eager=True)
    return kpi_views.site_daily_kpi_targets(counts, t.site, policy)


def weekday_sla_profile(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.weekday_sla_profile(load_tables(spark, location), policy)


def rolling_7day_collection_rate(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    t = load_tables(spark, location)
    return operations.rolling_7day_collection_rate(facts.delivery_facts(t, policy), policy)


def cod_value_band_collection(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.cod_value_band_collection(load_tables(spark, location), policy)


def sla_breach_list(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.sla_breach_list(load_tables(spark, location), policy)


def late_return_list(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.late_return_list(load_tables(spark, location), policy)


def parcel_sla_audit_trail(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Every arrival fact row with the rule that scored its SASC and vendor-return flags."""
    return operations.parcel_sla_audit_trail(load_tables(spark, location), policy)


# ---- data quality ---------------------------------------------------------


def input_checks(spark: SparkSession, location: str) -> DataFrame:
    """Validate the declared schemas, then count not-null, key and orphan-waybill breaches."""
    return quality.input_checks(load_tables(spark, location, validate=True))


def column_dependencies(spark: SparkSession, location: str, max_percent: float = 5) -> DataFrame:
    """Keys and dependencies that hold but for a few rows; publishes the values that break them."""
    found, broken = dependencies.column_dependencies(load_tables(spark, location), max_percent)
    publish(broken, f"{output_dir(spark, location)}/broken_dependencies")
    return found


def repeated_scan_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.repeated_scan_report(load_tables(spark, location))


def scan_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return quality.scan_anomalies(load_tables(spark, location))


def unknown_sites(spark: SparkSession, location: str) -> DataFrame:
    return quality.unknown_sites(load_tables(spark, location))


def misspelt_site_names(spark: SparkSession, location: str) -> DataFrame:
    """Every site that an unknown site name in the scans may be a misspelling of."""
    return quality.misspelt_site_names(load_tables(spark, location))


def exempt_sender_variants(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return quality.exempt_sender_variants(load_tables(spark, location).sender, policy)


def payment_type_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return quality.payment_type_conflicts(load_tables(spark, location))


# ---- operations -----------------------------------------------------------


def site_daily_volumes(spark: SparkSession, location: str) -> DataFrame:
    return operations.site_daily_volumes(load_tables(spark, location))


def issue_type_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return operations.issue_type_breakdown(load_tables(spark, location).issue_parcel)


def cod_cash_collected(spark: SparkSession, location: str) -> DataFrame:
    return operations.cod_cash_collected(load_tables(spark, location))


def open_runsheet_items(spark: SparkSession, location: str) -> DataFrame:
    return operations.open_runsheet_items(load_tables(spark, location))


def first_attempt_success(spark: SparkSession, location: str) -> DataFrame:
    return operations.first_attempt_success(load_tables(spark, location))


def missort_rate_by_site(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.missort_rate_by_site(load_tables(spark, location), policy)


def missort_reroutes(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    return operations.missort_reroutes(load_tables(spark, location), policy)


def parcel_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    return operations.parcel_lifecycle(load_tables(spark, location))


def current_parcel_status(spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    return operations.current_parcel_status(load_tables(spark, location), as_of)


def signature_lag_histogram(spark: SparkSession, location: str) -> DataFrame:
    return operations.signature_lag_histogram(load_tables(spark, location))


def return_backlog_aging(spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    return operations.return_backlog_aging(load_tables(spark, location), as_of)


def exempt_sender_holds(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of, policy: Policy = DEFAULT
) -> DataFrame:
    return operations.exempt_sender_holds(load_tables(spark, location), as_of, policy=policy)


def sender_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return operations.sender_scorecard(load_tables(spark, location))


def parcel_tracking_history(spark: SparkSession, location: str) -> DataFrame:
    """Every scan of every parcel in order, to trace parcels and find where they wait."""
    return tracking.parcel_tracking_history(load_tables(spark, location))


def site_daily_stock(
    spark: SparkSession, location: str, lo: dt.date = dt.date(2023, 7, 1), hi: dt.date = dt.date(2023, 7, 31)
) -> DataFrame:
    """Parcels lying at each site overnight, and what came in and left, for each day of a period."""
    return tracking.site_daily_stock(load_tables(spark, location), lo, hi)


def parcel_outcome_curves(spark: SparkSession, location: str, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """How long parcels lie before they are signed for or returned, counting open ones fairly."""
    return outcomes.parcel_outcome_curves(load_tables(spark, location), as_of)


def frequent_journeys(spark: SparkSession, location: str, min_percent: float = 1) -> DataFrame:
    """The scan sequences that many parcels share, and how often they end in a return."""
    return outcomes.frequent_journeys(load_tables(spark, location), min_percent)


def repair_scan_text(spark: SparkSession, location: str, output: str | None = None, policy: Policy = DEFAULT) -> DataFrame:
    """List misspelt scan values and write repaired copies of the six scan tables to ``output``.

    The copies lie there as ``<table>.parquet``; the source tables stay as they are.
    """
    t = load_tables(spark, location)
    output = output or f"{output_dir(spark, location, policy)}/repaired"
    found = write_copy(repairs.text_repairs(t, policy), f"{output}/repairs")
    for table in repairs.MATCHES:
        write_copy(repairs.repaired_table(getattr(t, TABLE_ATTRS[table]), table, found), f"{output}/{table}.parquet")
    return found


def shareable_copy(
    spark: SparkSession, location: str, secret: str | None = None, output: str | None = None, policy: Policy = DEFAULT
) -> DataFrame:
    """Write copies of all tables that name no parcel, site or vendor, and sum up the ledger that they yield.

    The copies lie in ``output``, a folder that must not hold any yet, as ``<table>.parquet``;
    by default each run makes a folder of its own. With the same ``secret``, copies of
    different runs use the same tokens. Without one, a random secret is used and forgotten.
    """
    t = load_tables(spark, location)
    output = output or f"{output_dir(spark, location, policy)}/shareable/{uuid.uuid4().hex}"
    for table, df in sharing.shareable_tables(t, secret or secrets.token_hex(32), policy).by_table_name().items():
        # Tokens hardly repeat, but Zstandard halves their hexadecimal digits.
        df.write.option("compression", "zstd").parquet(table_path(output, table))
    return sharing.ledger_summary(ledger_of(load_tables(spark, output), policy))


# ---- approximate and sampled ----------------------------------------------


def approx_daily_distinct_parcels(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_daily_distinct_parcels(load_tables(spark, location))


def approx_signature_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_signature_lag_quantiles(load_tables(spark, location))


def approx_top_senders(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    return approx.approx_top_senders(load_tables(spark, location), n)


def audit_sample(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    return approx.audit_sample(load_tables(spark, location).arrival, seed)


# ---- models ---------------------------------------------------------------


def site_kpi_clusters(spark: SparkSession, location: str, k: int = 4, policy: Policy = DEFAULT) -> DataFrame:
    """Peer clusters of sites by their monthly KPI profile."""
    rates = kpi_views.site_month_kpi_rates(counts_of(load_tables(spark, location), policy))
    return models.site_kpi_clusters(rates, k)


def arrival_volume_forecast(spark: SparkSession, location: str, horizon: int = 14) -> DataFrame:
    """Each site's forecast daily arrivals for the ``horizon`` days after the data ends."""
    return models.forecast_arrivals(models.daily_arrivals(load_tables(spark, location).arrival), horizon)


def sla_breach_model(spark: SparkSession, location: str, holdout_days: int = 14, policy: Policy = DEFAULT) -> DataFrame:
    """Breach probabilities of the last ``holdout_days`` days' arrivals from a model of the days before."""
    return models.sla_breach_model(load_tables(spark, location), policy, holdout_days)
