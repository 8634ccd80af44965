"""Inputs that a job must not stumble over: misfit values, missing KPIs, foreign tables, quiet sites."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from parcelscope.plans import bonus_run
from parcelscope.policy import DEFAULT
from parcelscope.sources.tables import conform
from parcelscope.streaming import ingest
from parcelscope.streaming import jobs as streaming_jobs

DAY = dt.date(2023, 7, 1)


def test_a_value_that_does_not_parse_becomes_null(spark):
    rows = [("w1", "s", "2023-07-01", "12.5", "2023-07-01 08:00:00"), ("w2", "s", "1st of July", "a lot", "soon")]
    df = spark.createDataFrame(rows, "waybill string, place string, arrival_date string, cod string, arrival_time string")
    good, bad = conform(df, "arrival", {"site_name": "place"}).orderBy("waybill").collect()
    assert (good.arrival_date, good.cod, good.arrival_time.hour) == (DAY, 12.5, 8)
    assert (bad.waybill, bad.site_name, bad.arrival_date, bad.cod, bad.arrival_time) == ("w2", "s", None, None, None)


def test_merge_refuses_a_table_that_is_no_ledger(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(3).write.parquet(path)
    ledger = spark.createDataFrame([], "site string, kpi_date date, kpi string, rate double, payable long")
    with pytest.raises(AnalysisException):
        bonus_run.merge_ledger(spark, ledger, path)
    assert spark.read.parquet(path).count() == 3


def test_streams_under_other_rules_keep_their_own_state(spark):
    other = DEFAULT.with_(dedupe_scans=True)
    assert streaming_jobs._root(spark, "/in", "ledger") != streaming_jobs._root(spark, "/in", "ledger", other)


def test_ingest_quarantines_misfits_and_keeps_the_latest_amount(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")

    folder = source / "amount.parquet"
    folder.mkdir(parents=True)

    def store(name, minute, waybills, cods):
        pq.write_table(pa.table({"waybill": pa.array(waybills, pa.string()), "cod": cods}), folder / name)
        os.utime(folder / name, (60 * minute, 60 * minute))

    # The earlier file is the larger one; the third holds amounts as text.
    store("b.parquet", 1, [f"w{i}" for i in range(500)], [1.0] * 500)
    store("a.parquet", 2, ["w1", None, "w2"], pa.array([2.0, 3.0, None]))
    store("c.parquet", 3, ["w3", "w4"], ["4.5", "a lot"])
    (report,) = ingest.ingest_scan_tables(spark, str(source), out, tables=["amount"]).collect()
    assert (report.rows_written, report.rows_quarantined) == (500, 2)
    now = {r.waybill: r.cod for r in ingest.current_amount(spark, out).collect()}
    assert (now["w0"], now["w1"], now["w2"], now["w3"], now["w4"]) == (1.0, 2.0, None, 4.5, 1.0)
