"""Reporting periods: closing one, running the jobs on one, and the days a stream reads."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from parcelscope.plans import bonus_run, jobs
from parcelscope.plans import sql as reference_sql
from parcelscope.sources.schema import SCHEMAS
from parcelscope.streaming.runsheet import RunsheetStream
from parcelscope.streaming.scans import WIDE_SCHEMA

JULY = dt.date(2023, 7, 1), dt.date(2023, 7, 31)
SCAN_DAY = {
    "arrival": "arrival_date",
    "delivery": "delivery_date",
    "signed_scans": "scan_date",
    "issue_parcel": "scan_date",
    "return_scans": "return_date",
}


def _paid(location: str, lo: dt.date, hi: dt.date, known_on: dt.date) -> dict[tuple, int]:
    """Pay by (site, kpi) of the reference ledger over the scans dated up to ``known_on``."""
    con = duckdb.connect()
    for table in SCHEMAS:
        known = f"WHERE {SCAN_DAY[table]} <= DATE '{known_on}'" if table in SCAN_DAY else ""
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet') {known}")
    ledger = reference_sql.query("bonus_ledger")
    rows = con.execute(
        f"SELECT site, kpi, SUM(COALESCE(payable, 0)) FROM ({ledger}) "
        f"WHERE kpi_date BETWEEN DATE '{lo}' AND DATE '{hi}' GROUP BY site, kpi"
    ).fetchall()
    return {(site, kpi): int(paid) for site, kpi, paid in rows}


def test_closing_again_keeps_other_periods(spark, small_dir, tmp_path):
    late = dt.date(2100, 1, 1)
    june = dt.date(2023, 6, 1), dt.date(2023, 6, 30)
    first = bonus_run.bonus_period_close(spark, small_dir, *june, closed_on=late, output=str(tmp_path))
    assert first.where("adjustment <> 0").count() == 0
    for _ in range(2):
        second = bonus_run.bonus_period_close(spark, small_dir, dt.date(2023, 7, 3), dt.date(2023, 7, 4), late, str(tmp_path))
    assert first.count() > 0 and second.count() > 0
    assert len(os.listdir(tmp_path)) == 2


def test_period_run_equals_the_periods_rows_of_the_full_run(spark, small_dir):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    whole = bonus_run.monthly_bonus_run(spark, small_dir).where(F.col("month") == F.lit(JULY[0]))
    assert rows(bonus_run.monthly_bonus_run(spark, small_dir, lo=JULY[0], hi=JULY[1])) == rows(whole)
    arrivals = jobs.arrival_facts(spark, small_dir).where(F.col("arrival_date") >= F.lit(JULY[0]))
    assert rows(jobs.arrival_facts(spark, small_dir, lo=JULY[0])) == rows(arrivals)


def test_runsheet_batch_reads_only_its_own_days(spark, tmp_path):
    stream = RunsheetStream(spark, str(tmp_path))

    def scan(table: str, waybill: str, day: int) -> tuple:
        return table, waybill, "Depot", dt.date(2023, 7, day), dt.datetime(2023, 7, day, 12), None, None

    batches = [[scan("delivery", f"W{day}", day), scan("delivery", f"X{day}", day)] for day in range(1, 9)]
    for i, rows in enumerate([*batches, [scan("signed_scans", "W3", 3)]]):
        stream.process(spark.createDataFrame(rows, WIDE_SCHEMA), i)
    last = spark.read.parquet(f"{tmp_path}/touched/batch_id=8")
    read = stream.received(8, last)
    assert read.count() == 3
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.waybill for r in stream.items().collect()} == {f"{k}{d}" for k in "WX" for d in range(1, 9)} - {"W3"}
