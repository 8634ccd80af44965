"""Bonus statements add up to the ledger, and each can be read alone."""

import os

from pyspark.sql import functions as F

from parcelscope.operators import ranking
from parcelscope.plans import bonus_run, jobs
from parcelscope.session import published


def test_every_site_has_one_statement_per_month_that_adds_up(spark, small_dir):
    lines = bonus_run.site_bonus_statements(spark, small_dir)
    again = bonus_run.site_bonus_statements(spark, small_dir)
    assert again.count() == lines.count()
    ledger = jobs.bonus_ledger(spark, small_dir)
    of_row = lines.groupBy("kpi", "site", "kpi_date").agg(F.sum("volume").alias("bonus_volume"), F.sum("payable").alias("payable"))
    assert sorted(of_row.collect()) == sorted(ledger.where("payable > 0").select(*of_row.columns).collect())

    table = f"{jobs.output_dir(spark, small_dir)}/statements/site_statements"
    stored = published(spark, table)
    monthly = {(r.month, r.site): r.payable for r in ranking.monthly_site_bonus(ledger).collect()}
    assert 0 in monthly.values()
    opening = stored.where("waybill IS NULL").collect()
    assert len(opening) == len(monthly)
    assert {(r.month, r.site): r.month_payable for r in opening} == monthly

    # One site's folder holds its whole statement and nobody else's.
    (month, site), total = max(monthly.items(), key=lambda item: item[1])
    run = stored.inputFiles()[0].split("/stored_month=")[0]
    own = spark.read.parquet(f"{run}/stored_month={month}/stored_site={site}")
    assert own.select("month", "site", "month_payable").distinct().collect() == [(month, site, total)]
    assert own.where("waybill IS NOT NULL").agg(F.sum("payable")).first()[0] == total
