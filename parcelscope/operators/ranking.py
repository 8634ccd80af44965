"""Monthly totals, rankings and period-over-period views of the bonus ledger.

All inputs here are already aggregated to at most one row per KPI, site and
day, so window partitions hold a few hundred sites per month or a few dozen
days per site, whatever the volume of scans behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.policy import COD, OPEN_RUNSHEET, PREPAID, SASC, VENDOR_RETURN


def _pay() -> F.Column:
    return F.coalesce(F.col("payable"), F.lit(0)).cast("long")


def monthly_site_bonus(ledger: DataFrame) -> DataFrame:
    """Total bonus payable per site and calendar month; a NULL payable counts as 0."""
    return ledger.groupBy(F.trunc("kpi_date", "month").alias("month"), "site").agg(
        F.sum(_pay()).cast("long").alias("payable")
    )


def site_ranking(monthly: DataFrame) -> DataFrame:
    """Rank sites within each month by total payable; ties share a rank (1, 1, 3)."""
    w = Window.partitionBy("month").orderBy(F.desc("payable"))
    return monthly.select("month", "site", "payable", F.rank().over(w).cast("int").alias("rank"))


def _positioned(monthly: DataFrame, n: int, best_first: bool) -> DataFrame:
    order = F.desc("payable") if best_first else F.asc("payable")
    w = Window.partitionBy("month").orderBy(order, F.asc("site"))
    # Filtering on row_number lets Spark cut each partition to n rows before the shuffle.
    return (
        monthly.select("month", "site", "payable", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= n)
        .select("month", "site", "payable", F.col("position").cast("int").alias("position"))
    )


def top_sites(monthly: DataFrame, n: int = 20) -> DataFrame:
    """The n best-paid sites of each month; equal pay ordered by site name."""
    return _positioned(monthly, n, best_first=True)


def bottom_sites(monthly: DataFrame, n: int = 20) -> DataFrame:
    """The n worst-paid sites of each month among sites with ledger rows."""
    return _positioned(monthly, n, best_first=False)


def with_previous_month(df: DataFrame, value: str, prev_name: str) -> DataFrame:
    """Add ``prev_name``: the same site's ``value`` in the preceding calendar month, or NULL."""
    w = Window.partitionBy("site").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn(
        prev_name, F.when(prev_month == F.add_months(F.col("month"), -1), prev_value)
    )


def month_over_month_payout(monthly: DataFrame) -> DataFrame:
    """Each site's monthly bonus next to its previous month's, with the change."""
    return with_previous_month(monthly, "payable", "prev_payable").select(
        "month",
        "site",
        "payable",
        F.col("prev_payable").cast("long").alias("prev_payable"),
        (F.col("payable") - F.col("prev_payable")).cast("long").alias("change"),
    )


def rank_movement(ranked: DataFrame) -> DataFrame:
    """How each site's monthly rank moved; positive change means the site climbed."""
    return with_previous_month(ranked, "rank", "prev_rank").select(
        "month",
        "site",
        "rank",
        F.col("prev_rank").cast("int").alias("prev_rank"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def month_to_date_payout(ledger: DataFrame) -> DataFrame:
    """Daily bonus per site with its running month-to-date total."""
    daily = ledger.groupBy("site", F.col("kpi_date").alias("day")).agg(F.sum(_pay()).cast("long").alias("day_payable"))
    w = (
        Window.partitionBy("site", F.trunc("day", "month"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("site", "day", "day_payable", F.sum("day_payable").over(w).cast("long").alias("mtd_payable"))


def payout_breakdown_monthly(ledger: DataFrame) -> DataFrame:
    """Monthly pay statement per site, broken down by KPI."""
    parts = {
        "sasc_pay": SASC,
        "return_pay": VENDOR_RETURN,
        "cod_pay": COD,
        "prepaid_pay": PREPAID,
        "runsheet_pay": OPEN_RUNSHEET,
    }
    aggs = [F.sum(F.when(F.col("kpi") == kpi, _pay()).otherwise(0)).cast("long").alias(name) for name, kpi in parts.items()]
    out = ledger.groupBy(F.trunc("kpi_date", "month").alias("month"), "site").agg(*aggs)
    total = sum((F.col(c) for c in parts), F.lit(0))
    return out.select("month", "site", *parts, total.cast("long").alias("total_pay"))


def monthly_summary(ranked: DataFrame, top: DataFrame, bottom: DataFrame) -> DataFrame:
    """Ranked monthly totals with membership of the top and bottom lists."""
    t = top.select("month", "site", F.lit(True).alias("in_top20"))
    b = bottom.select("month", "site", F.lit(True).alias("in_bottom20"))
    return (
        ranked.join(t, ["month", "site"], "left")
        .join(b, ["month", "site"], "left")
        .select(
            "month",
            "site",
            "payable",
            "rank",
            F.coalesce("in_top20", F.lit(False)).alias("in_top20"),
            F.coalesce("in_bottom20", F.lit(False)).alias("in_bottom20"),
        )
    )
