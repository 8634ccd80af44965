"""Operational and quality reports on a dozen parcels, with results worked out by hand."""

import datetime as dt

import pytest

from parcelscope.operators import operations, quality
from parcelscope.policy import DEFAULT
from parcelscope.sources import schema as S
from parcelscope.sources.tables import Tables

AS_OF = dt.date(2023, 7, 31)
EXEMPT = sorted(DEFAULT.exempt_senders)[0]


def d(day: int, month: int = 7) -> dt.date:
    return dt.date(2023, month, day)


def noon(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12)


ARRIVALS = [
    ("P1", "A", d(3)), ("P1", "B", d(4)),
    ("P2", "A", d(3)),
    ("P3", "A", d(3)),
    ("P4", "A", d(3)), ("P4", "C", d(4)), ("P4", "B", d(5)),
    ("P5", "B", d(24)), ("P6", "B", d(23)), ("P7", "B", d(30, 6)), ("P8", "B", d(1, 8)), ("P9", "B", d(1)),
    ("P10", "B", d(24)), ("P11", "B", d(23)),
]
SIGNATURES = [("P1", "B", d(5)), ("P3", "A", d(2, 8)), ("P9", "Z", d(2)), ("P5", "B", d(23))]
RETURNS = [("P4", "B", d(6)), ("P6", "B", d(22)), ("P5", "B", d(25))]
ISSUES = [
    ("P1", "A", "Wrong Sorting", d(3)), ("P1", "A", "Wrong Sorting", d(4)), ("P2", "A", "Wrong Sorting", d(3)),
    ("P3", "A", "wrong sorting", d(3)), ("P4", "A", "Wrong Sorting", d(3)),
]
ATTEMPTS = [("P12", "B", d(5)), ("P1", "b ", d(6))]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "arrival": [(w, s, day, 0.0, noon(day)) for w, s, day in ARRIVALS],
        "sender": [("P1", EXEMPT), ("P5", EXEMPT), ("P7", EXEMPT), ("P10", EXEMPT), ("P11", "Some Shop")],
        "return_scans": [(w, s, noon(day), day, "A") for w, s, day in RETURNS],
        "signed_scans": [(w, s, noon(day), day) for w, s, day in SIGNATURES],
        "issue_parcel": ISSUES,
        "delivery": [(w, s, day, noon(day)) for w, s, day in ATTEMPTS],
        "site": [("A", "D1"), ("B", "D2")],
        "amount": [("P1", 0.0)],
    }
    df = {name: spark.createDataFrame(r, S.nullable_schema(name)) for name, r in rows.items()}
    return Tables(returns=df.pop("return_scans"), signed=df.pop("signed_scans"), **df)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_missorted_parcels_go_to_their_next_site(tables):
    # P4 came to C before B; the label of P3 is spelt otherwise and does not count.
    assert _rows(operations.missort_reroutes(tables)) == sorted([("A", "B", 1), ("A", "C", 1), ("A", None, 1)], key=repr)


def test_backlog_counts_what_is_not_cleared_by_the_day(tables):
    found = {(r.site, r.bucket): r.parcels for r in operations.return_backlog_aging(tables, AS_OF).collect()}
    assert found == {
        ("A", "15-30"): 4, ("C", "15-30"): 1, ("B", "0-7"): 1, ("B", "8-14"): 1, ("B", "15-30"): 1, ("B", "31+"): 1
    }


def test_exempt_parcels_held_over_thirty_days(tables):
    assert _rows(operations.exempt_sender_holds(tables, AS_OF)) == [("P7", EXEMPT, d(30, 6), 31)]


def test_scans_that_contradict_the_arrival(tables):
    assert _rows(quality.scan_anomalies(tables)) == sorted(
        [
            ("signed_before_arrival", "P5", "B", d(23)),
            ("signed_at_other_site", "P9", "Z", d(2)),
            ("return_before_arrival", "P6", "B", d(22)),
            ("returned_after_signature", "P5", "B", d(25)),
            ("attempt_without_arrival", "P12", "B", d(5)),
        ],
        key=repr,
    )


def test_site_names_without_a_record(tables):
    found = {(r.table_name, r.column_name, r.site_value, r.rows, r.close_match) for r in quality.unknown_sites(tables).collect()}
    assert found == {
        ("arrival", "site_name", "C", 1, None),
        ("signed_scans", "site", "Z", 1, None),
        ("delivery", "site", "b ", 1, "B"),
    }
