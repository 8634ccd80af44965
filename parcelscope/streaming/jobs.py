"""Streaming jobs over the tables under a location, each resumable from its checkpoint.

Each job keeps its checkpoint and outputs under the session's shared folder, in
a folder derived from the input location, so calling it again resumes the same
streams: files already consumed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.policy import DEFAULT, Policy
from parcelscope.session import run_dir
from parcelscope.streaming.ingest import ingest_scan_tables
from parcelscope.streaming.ledger import run_ledger_stream
from parcelscope.streaming.runsheet import run_missort_alerts_stream, run_open_runsheet_stream


def _root(spark: SparkSession, location: str, name: str, policy: Policy = DEFAULT) -> str:
    """Where a stream keeps its state: rules that differ from the default have a folder of their own."""
    return f"{run_dir(spark, location, None if policy == DEFAULT else policy)}/streams/{name}"


def scan_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the seven growing tables into typed tables with a quarantine; rows per table."""
    return ingest_scan_tables(spark, location, _root(spark, location, "ingest"))


def stream_bonus_ledger(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """The daily ledger maintained from the scan streams, as of the files now present."""
    return run_ledger_stream(spark, location, _root(spark, location, "parcel_ledger", policy), policy)


def stream_open_runsheet(spark: SparkSession, location: str) -> DataFrame:
    """The live list of delivery attempts not yet closed, as of the files now present."""
    return run_open_runsheet_stream(spark, location, _root(spark, location, "open_runsheet"))


def stream_missort_alerts(spark: SparkSession, location: str, policy: Policy = DEFAULT) -> DataFrame:
    """Running count of mis-sorted parcels per site and day, as of the files now present."""
    return run_missort_alerts_stream(spark, location, _root(spark, location, "missort_alerts", policy), policy)
