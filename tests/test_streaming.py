"""Streaming jobs over input that arrives in several files, with a stop and restart.

Each table of the smallest set is cut into three consecutive slices (the last
holding the back-filled late rows), written as separate files of a table
folder. The first two slices are consumed, the stream stops, the third slice
arrives, and the stream is restarted from its checkpoint. The final result
must equal the batch job over the whole input.
"""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelscope.operators import operations
from parcelscope.plans import jobs
from parcelscope.sources.schema import GROWING_TABLES, SCHEMAS
from parcelscope.sources.tables import load_tables
from parcelscope.streaming.ingest import ingest_scan_tables
from parcelscope.streaming.ledger import LedgerStream, run_ledger_stream
from parcelscope.streaming.runsheet import run_missort_alerts_stream, run_open_runsheet_stream

from .conftest import data_root


def _slices(n_rows: int, parts: int = 3) -> list[tuple[int, int]]:
    bounds = [n_rows * i // parts for i in range(parts + 1)]
    return list(zip(bounds[:-1], bounds[1:]))


@pytest.fixture(scope="module")
def staged_input():
    """A folder whose growing tables receive their rows one slice at a time."""
    source = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="stream-input-")
    tables = {t: pq.read_table(os.path.join(source, f"{t}.parquet")) for t in GROWING_TABLES}
    pq.write_table(pq.read_table(os.path.join(source, "site.parquet")), os.path.join(target, "site.parquet"))
    for t in GROWING_TABLES:
        os.makedirs(os.path.join(target, f"{t}.parquet"))

    def add_slice(k: int) -> None:
        for t, data in tables.items():
            lo, hi = _slices(data.num_rows)[k]
            pq.write_table(data.slice(lo, hi - lo), os.path.join(target, f"{t}.parquet", f"part-{k:03d}.parquet"))

    return source, target, add_slice


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_survive_restart_and_match_batch(spark, staged_input):
    source, target, add_slice = staged_input
    root = tempfile.mkdtemp(prefix="stream-out-")
    add_slice(0)
    add_slice(1)
    run_ledger_stream(spark, target, f"{root}/ledger", max_files_per_trigger=1)
    run_open_runsheet_stream(spark, target, f"{root}/runsheet", max_files_per_trigger=1)
    run_missort_alerts_stream(spark, target, f"{root}/alerts", max_files_per_trigger=1)
    ingest_scan_tables(spark, target, f"{root}/ingest", max_files_per_trigger=1)
    add_slice(2)
    ledger = run_ledger_stream(spark, target, f"{root}/ledger", max_files_per_trigger=1)
    runsheet = run_open_runsheet_stream(spark, target, f"{root}/runsheet", max_files_per_trigger=1)
    alerts = run_missort_alerts_stream(spark, target, f"{root}/alerts", max_files_per_trigger=1)
    report = ingest_scan_tables(spark, target, f"{root}/ingest", max_files_per_trigger=1)

    whole = load_tables(spark, source)
    assert _rows(ledger) == _rows(jobs.ledger_of(whole))
    assert _rows(runsheet) == _rows(operations.open_runsheet_items(whole))
    expected_alerts = (
        whole.issue_parcel.where(F.col("type") == "Wrong Sorting")
        .groupBy("site", "scan_date")
        .agg(F.countDistinct("waybill"))
    )
    expected = sorted(tuple(r) for r in expected_alerts.collect())
    assert sorted(tuple(r) for r in alerts.collect()) == expected
    counts = {r["table_name"]: (r["rows_written"], r["rows_quarantined"]) for r in report.collect()}
    for t in GROWING_TABLES:
        df = whole.by_table_name()[t]
        n = df.select("waybill").distinct().count() if t == "amount" else df.count()
        assert counts[t] == (n, 0)


def test_ledger_stream_rerun_without_new_files_changes_nothing(spark, staged_input):
    _, target, add_slice = staged_input
    for k in range(3):
        add_slice(k)
    root = tempfile.mkdtemp(prefix="stream-rerun-")
    first = _rows(run_ledger_stream(spark, target, root))
    second = _rows(run_ledger_stream(spark, target, root))
    assert first == second


def test_late_signature_and_amount_revise_past_days_from_state_alone(spark, tmp_path):
    """A parcel's later scans arrive in files of their own; earlier files are gone by then."""
    waybill, day = "KX1", dt.date(2023, 6, 5)
    at = dt.datetime(2023, 6, 5, 9)
    files = {
        "arrival": [(waybill, "S", day, 0.0, at)],
        "delivery": [(waybill, "S", day, at)],
        "signed_scans": [(waybill, "S", at, day)],
        "amount": [(waybill, 0.0)],
    }
    spark.createDataFrame([("S", "D1")], "site string, type string").write.parquet(f"{tmp_path}/site.parquet")

    def add(table: str, rows: list, k: int) -> None:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/new-{table}-{k}")
        os.makedirs(f"{tmp_path}/{table}.parquet", exist_ok=True)
        for name in os.listdir(f"{tmp_path}/new-{table}-{k}"):
            if name.endswith(".parquet"):
                os.rename(f"{tmp_path}/new-{table}-{k}/{name}", f"{tmp_path}/{table}.parquet/{k}-{name}")

    def ledger() -> dict:
        return {r.kpi: (r.rate, r.bonus_volume, r.payable) for r in run_ledger_stream(spark, str(tmp_path), f"{tmp_path}/out").collect()}

    for table in GROWING_TABLES:
        add(table, [], 0)
    add("arrival", files["arrival"], 1)
    add("delivery", files["delivery"], 1)
    assert ledger() == {"SASC KPI": (0, 0, 0), "Vendor return KPI": (0, 0, 0), "COD": (0, 0, 0), "Open Runsheet": (0, None, 0)}
    for table in ("arrival", "delivery"):
        for name in os.listdir(f"{tmp_path}/{table}.parquet"):
            os.rename(f"{tmp_path}/{table}.parquet/{name}", f"{tmp_path}/new-{table}-1/seen-{name}")
    add("signed_scans", files["signed_scans"], 2)
    assert ledger() == {"SASC KPI": (1, 1, 50), "COD": (1, 1, 70), "Open Runsheet": (1, None, None)}
    add("amount", files["amount"], 3)
    assert ledger() == {"SASC KPI": (1, 1, 50), "Prepaid": (1, 1, 50), "Open Runsheet": (1, 1, 50)}
    add("amount", [(waybill, 12.0)], 4)
    assert ledger()["COD"] == (1, 1, 70)


def test_first_batch_is_scored_once(spark, small_dir, tmp_path, monkeypatch):
    scored, sums = [], LedgerStream._sums
    monkeypatch.setattr(LedgerStream, "_sums", lambda self, rows: scored.append(rows) or sums(self, rows))
    run_ledger_stream(spark, small_dir, str(tmp_path))
    assert len(scored) == 1
