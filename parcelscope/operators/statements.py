"""Monthly statements that show each site which parcels earned its bonus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.bonus import collection_population, prepaid_standard, return_population, sasc_population, target_columns
from parcelscope.operators.common import bounded_broadcast
from parcelscope.operators.ranking import monthly_site_bonus
from parcelscope.policy import COD, DEFAULT, OPEN_RUNSHEET, PREPAID, SASC, VENDOR_RETURN, Policy

LINE_KEY = ("kpi", "site", "kpi_date", "waybill")
LINE_COLUMNS = ("month", "site", "kpi", "kpi_date", "waybill", "volume", "payable")


def _counted(facts: DataFrame, site: str, day: str, earned: dict[str, Column]) -> DataFrame:
    """How many fact rows of each parcel count for a site's pay, per KPI and day."""
    kpis = F.array_compact(F.array(*[F.when(counts, F.lit(kpi)) for kpi, counts in earned.items()]))
    rows = facts.select(F.explode(kpis).alias("kpi"), F.col(site).alias("site"), F.col(day).alias("kpi_date"), "waybill")
    return rows.groupBy(*LINE_KEY).agg(F.count("*").alias("volume"))


def paid_parcels(arrival_facts: DataFrame, delivery_facts: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The parcels behind every ledger row that pays: one row per KPI, site, day and waybill.

    ``volume`` is how often the ledger counts the parcel, repeated scans included, and
    ``payable`` what it earned. Both add up to the ledger row's bonus_volume and payable.
    ``ledger`` should be a written table, since its paying rows are counted before the join.
    """
    prepaid = F.col("parcel_type") == "Prepaid"
    arrivals = {
        SASC: sasc_population(policy) & prepaid & (F.col("sasc") == 1),
        VENDOR_RETURN: return_population(policy) & prepaid & (F.col("ontime_return") == 1),
    }
    collected = F.col("cr") == 1
    attempts = {
        COD: collection_population(policy) & (F.col("parcel_type") == "COD") & collected,
        PREPAID: prepaid_standard() & collected,
        # The runsheet bonus pays for the day's standard prepaid collections too.
        OPEN_RUNSHEET: prepaid_standard() & collected,
    }
    counted = _counted(arrival_facts, "site_name", "arrival_date", arrivals).unionByName(
        _counted(delivery_facts, "site", "delivery_date", attempts)
    )
    paying = bounded_broadcast(ledger.where("payable > 0").select("kpi", "site", "kpi_date"), 1_000_000)
    _, unit_pay = target_columns(policy)
    return counted.join(paying, ["kpi", "site", "kpi_date"], "left_semi").select(
        F.trunc("kpi_date", "month").alias("month"), "site", "kpi", "kpi_date", "waybill", "volume", (F.col("volume") * unit_pay).alias("payable")
    )


def statement_lines(paid: DataFrame, ledger: DataFrame) -> DataFrame:
    """All lines of all statements, each with its statement's ``month_payable``.

    Every site with a ledger row in a month has a statement. It opens with a line that
    names no parcel and whose payable is the month's total, 0 where nothing was earned.
    """
    totals = monthly_site_bonus(ledger)
    opening = totals.select(
        "month", "site", *[F.lit(None).cast(t).alias(c) for c, t in (("kpi", "string"), ("kpi_date", "date"), ("waybill", "string"), ("volume", "long"))], "payable"
    ).withColumn("month_payable", F.col("payable"))
    lines = paid.join(totals.withColumnRenamed("payable", "month_payable"), ["month", "site"])
    return opening.unionByName(lines.select(*LINE_COLUMNS, "month_payable"))
