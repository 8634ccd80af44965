"""The bonus job end to end, and maintenance of its published tables.

``run_monthly_bonus`` is the job a data team schedules: validate the inputs,
publish the input checks, the two fact tables, the daily ledger and the ranked
monthly totals. Every rerun writes new runs of its outputs, never into old ones, and
each stage reads the previous stage's written table, so a lost executor costs
one stage, not the whole lineage.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import bonus, facts, quality, ranking, statements
from parcelscope.operators.bonus import LEDGER_COLUMNS
from parcelscope.plans.jobs import ledger_of, output_dir
from parcelscope.policy import DEFAULT, Policy
from parcelscope.session import publish, run_dir, shared_dir
from parcelscope.sources.schema import SCAN_TABLES
from parcelscope.sources.tables import Tables, load_tables

LEDGER_KEY = ("kpi", "site", "kpi_date")


@dataclass(frozen=True)
class BonusRunOutputs:
    """Paths of the tables one run publishes."""

    root: str

    @property
    def input_checks(self) -> str:
        return f"{self.root}/input_checks"

    @property
    def arrival_facts(self) -> str:
        return f"{self.root}/arrival_facts"

    @property
    def missorted(self) -> str:
        return f"{self.root}/missorted_parcels"

    @property
    def delivery_facts(self) -> str:
        return f"{self.root}/delivery_facts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/daily_ledger"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_site_bonus"

    @property
    def top(self) -> str:
        return f"{self.root}/top_sites"

    @property
    def bottom(self) -> str:
        return f"{self.root}/bottom_sites"


def run_monthly_bonus(
    t: Tables,
    out: BonusRunOutputs,
    policy: Policy = DEFAULT,
    n: int = 20,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
) -> DataFrame:
    """Publish checks, facts, ledger and monthly totals; return ranked totals with list membership.

    Columns: month, site, payable, rank, in_top20, in_bottom20. With ``lo`` or
    ``hi``, only arrivals and attempts of that period are scored; the checks
    always cover the whole tables.
    """
    period = facts.restrict_period(t, lo, hi)

    def arrivals() -> DataFrame:
        missorted = publish(facts.wrong_sorted(t.issue_parcel, policy), out.missorted)
        return publish(facts.arrival_facts(period, policy, missorted), out.arrival_facts, day="arrival_date")

    # None of these needs another, so the last tasks of one leave room for the next.
    with ThreadPoolExecutor(max_workers=3) as pool:
        checks = pool.submit(lambda: publish(quality.input_checks(t), out.input_checks))
        af = pool.submit(arrivals)
        df = publish(facts.delivery_facts(period, policy), out.delivery_facts, day="delivery_date")
        checks.result()
        af = af.result()
    ledger = publish(bonus.bonus_ledger(af, df, policy), out.ledger)
    monthly = ranking.monthly_site_bonus(ledger)
    top = publish(ranking.top_sites(monthly, n), out.top)
    bottom = publish(ranking.bottom_sites(monthly, n), out.bottom)
    summary = ranking.monthly_summary(ranking.site_ranking(monthly), top, bottom)
    return publish(summary, out.monthly)


def monthly_bonus_run(
    spark: SparkSession, location: str, policy: Policy = DEFAULT, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Validate the tables under ``location`` and run the whole bonus job on them, or on one period."""
    t = load_tables(spark, location, validate=True)
    out = BonusRunOutputs(f"{output_dir(spark, location, policy, lo, hi)}/bonus_run")
    return run_monthly_bonus(t, out, policy, lo=lo, hi=hi)


# ---- closing a period --------------------------------------------------------------


def site_statement(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Each site's pay per KPI in the closed and the current ledger, and the difference still due.

    One row per (site, kpi) with a row in either ledger; missing pay counts as 0.
    """
    paid, nothing = F.coalesce("payable", F.lit(0)).cast("long"), F.lit(0).cast("long")
    both = closed.select("site", "kpi", paid.alias("closed"), nothing.alias("current")).union(
        current.select("site", "kpi", nothing, paid)
    )
    return (
        both.groupBy("site", "kpi")
        .agg(F.sum("closed").alias("closed_payable"), F.sum("current").alias("current_payable"))
        .withColumn("adjustment", F.col("current_payable") - F.col("closed_payable"))
    )


def bonus_period_close(
    spark: SparkSession,
    location: str,
    lo: dt.date = dt.date(2023, 7, 1),
    hi: dt.date = dt.date(2023, 7, 31),
    closed_on: dt.date = dt.date(2023, 7, 31),
    output: str | None = None,
    policy: Policy = DEFAULT,
) -> DataFrame:
    """Close the period [lo, hi]: what each site earned as known on ``closed_on``, and what later scans change.

    Writes the period's facts, its closed and its current daily ledger and the
    site statement to a folder of the period under ``output``. Closing the same
    period again makes a new run of that folder's tables; other periods stay as they are.
    """
    root = f"{output.rstrip('/')}/{lo}-to-{hi}" if output else f"{output_dir(spark, location, policy, lo, hi)}/close"
    t = load_tables(spark, location)
    period = facts.restrict_period(t, lo, hi)
    arrivals = publish(facts.arrival_facts(period, policy), f"{root}/arrival_facts")
    attempts = publish(facts.delivery_facts(period, policy), f"{root}/delivery_facts")
    current = publish(bonus.bonus_ledger(arrivals, attempts, policy), f"{root}/current_ledger")
    closed = publish(ledger_of(facts.restrict_period(facts.known_on(t, closed_on), lo, hi), policy), f"{root}/closed_ledger")
    return publish(site_statement(closed, current), f"{root}/site_statement")


def site_bonus_statements(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Write every site's monthly bonus statement, and return the lines of all that name a parcel.

    Each statement is a folder of its own, ``stored_month=<month>/stored_site=<site>``, in
    the newest run of the ``site_statements`` table, so a site can be given its folder alone.
    A rerun's statements take the place of the earlier ones.
    """
    root = f"{output_dir(spark, location, policy)}/statements"
    t = load_tables(spark, location)
    arrivals = publish(facts.arrival_facts(t, policy), f"{root}/arrival_facts")
    attempts = publish(facts.delivery_facts(t, policy), f"{root}/delivery_facts")
    ledger = publish(bonus.bonus_ledger(arrivals, attempts, policy), f"{root}/ledger")
    lines = statements.statement_lines(statements.paid_parcels(arrivals, attempts, ledger, policy), ledger)
    written = publish(lines, f"{root}/site_statements", day="month", site="site")
    return written.where("waybill IS NOT NULL").select(*statements.LINE_COLUMNS)


# ---- keeping a persisted ledger current ----------------------------------------


def ledger_changes(current: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keyed differences between a persisted ledger and a recomputed one.

    One row per key that must change: ``change`` is 'insert', 'update' or
    'delete'; ``month`` is the key's calendar month.
    """
    old = current.select(*LEDGER_KEY, *[F.col(c).alias(f"old_{c}") for c in LEDGER_COLUMNS[3:]])
    new = recomputed.select(*LEDGER_KEY, *[F.col(c).alias(f"new_{c}") for c in LEDGER_COLUMNS[3:]], F.lit(True).alias("present"))
    old = old.withColumn("existed", F.lit(True))
    same = reduce(
        lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in LEDGER_COLUMNS[3:]]
    )
    change = (
        F.when(F.col("existed").isNull(), "insert")
        .when(F.col("present").isNull(), "delete")
        .when(~same, "update")
    )
    return (
        old.join(new, list(LEDGER_KEY), "full")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("change", *LEDGER_KEY, F.trunc("kpi_date", "month").alias("month"))
    )


def merge_ledger(spark: SparkSession, recomputed: DataFrame, table_path: str) -> dict[str, int]:
    """Merge a recomputed ledger into the persisted ledger table at ``table_path``.

    The table is stored partitioned by month. New keys are inserted, changed
    keys updated and vanished keys deleted by rewriting only the months that
    hold a change (dynamic partition overwrite); months without a change are
    not touched, and a rerun without new input writes nothing. A month whose
    every key vanished is removed by rewriting the table whole. Returns the
    number of keys inserted, updated and deleted.
    """
    # The recomputed ledger is read three times below; checkpointing it to the
    # shared folder computes it once and cuts its lineage.
    shared_dir(spark)
    recomputed = recomputed.select(*LEDGER_COLUMNS).checkpoint(eager=True)
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException as e:
        # Only a missing table may be created; whatever else lies there is not ours to replace.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    current = None if stored is None else stored.select(*LEDGER_COLUMNS)
    if current is None:
        recomputed.withColumn("month", F.trunc("kpi_date", "month")).write.mode("overwrite").partitionBy(
            "month"
        ).parquet(table_path)
        n = spark.read.parquet(table_path).count()
        return {"insert": n, "update": 0, "delete": 0}

    changes = ledger_changes(current, recomputed)
    # One small row per changed month and kind: bounded by months x 3.
    summary = changes.groupBy("month", "change").count().collect()
    stats = {"insert": 0, "update": 0, "delete": 0}
    for row in summary:
        stats[row["change"]] += row["count"]
    if not summary:
        return stats
    months = sorted({row["month"] for row in summary})
    new_months = {r["month"] for r in recomputed.select(F.trunc("kpi_date", "month").alias("month")).distinct().collect()}
    staged = recomputed.withColumn("month", F.trunc("kpi_date", "month"))
    if any(m not in new_months for m in months):
        # A month emptied completely: only a full rewrite removes it. The
        # recomputed ledger does not read the table, so it can replace it.
        staged.write.mode("overwrite").partitionBy("month").parquet(table_path)
        return stats
    writer = staged.where(F.col("month").isin(months)).write.mode("overwrite").partitionBy("month")
    writer.option("partitionOverwriteMode", "dynamic").parquet(table_path)
    return stats


def read_ledger_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The persisted ledger table with the ledger's own columns."""
    return spark.read.parquet(table_path).select(*LEDGER_COLUMNS)


def ledger_merge_refresh(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Bring the persisted ledger table of ``location`` up to date with its current input."""
    table_path = f"{output_dir(spark, location, policy)}/ledger_table"
    merge_ledger(spark, ledger_of(load_tables(spark, location), policy), table_path)
    return read_ledger_table(spark, table_path)


# ---- clean copies of the scan tables ---------------------------------------


def dedupe_tables(t: Tables, out_root: str) -> DataFrame:
    """Write each scan table with exact repeated rows removed; report rows in, out and dropped.

    Rows are compared whole and exactly: text differing in case or spacing is
    kept apart. Each clean copy replaces the previous one.
    """
    spark = t.arrival.sparkSession
    frames = t.by_table_name()
    reports = []
    for table in SCAN_TABLES:
        df = frames[table]
        path = f"{out_root}/{table}"
        df.distinct().write.mode("overwrite").parquet(path)
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in")).withColumn("table_name", F.lit(table))
        rows_out = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_out")).withColumn("table_name", F.lit(table))
        reports.append(rows_in.join(rows_out, "table_name"))
    report = reduce(DataFrame.unionByName, reports)
    return report.select(
        "table_name",
        F.col("rows_in").cast("long").alias("rows_in"),
        F.col("rows_out").cast("long").alias("rows_out"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("dropped"),
    )


def dedupe_scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Clean copies of the six scan tables of ``location`` under the shared folder."""
    return dedupe_tables(load_tables(spark, location), f"{run_dir(spark, location)}/clean")
