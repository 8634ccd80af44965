"""Signatures and returns paired with the visit they belong to, on parcels worked out by hand."""

import datetime as dt

from parcelscope.operators import visits
from parcelscope.sources.schema import SCHEMAS, nullable_schema
from parcelscope.sources.tables import tables_from_frames


def june(day: int) -> dt.date:
    return dt.date(2023, 6, day)


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2023, 6, day, hour)


def tables(spark, **rows):
    return tables_from_frames({name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def test_each_scan_belongs_to_one_visit(spark):
    t = tables(
        spark,
        arrival=[("K1", "A", june(5), 0.0, at(5)), ("K1", "A", june(5), 0.0, at(5)), ("K1", "A", june(12), 0.0, at(12)), ("K1", "B", june(8), 0.0, at(8))],
        signed_scans=[("K1", "A", at(4), june(4)), ("K1", "A", at(12), june(12)), ("K1", "C", at(9), june(9))],
        return_scans=[("K1", "A", at(11), june(11), "P"), ("K1", "B", at(30), june(30), "P")],
    )
    found = sorted((r.site_name, r.scan, r.day.day, r.arrival_date.day) for r in visits.scans_by_visit(t).collect())
    assert found == [("A", "returned", 11, 5), ("A", "signed", 4, 5), ("A", "signed", 12, 12), ("B", "returned", 30, 8)]


def test_a_parcel_that_comes_twice_is_paid_once_per_visit(spark):
    """Returned after its first visit, signed for on its second; both arrival scans are repeated."""
    t = tables(
        spark,
        arrival=[("K1", "A", june(d), 0.0, at(d, h)) for d in (5, 12) for h in (8, 9)],
        signed_scans=[("K1", "A", at(12), june(12))],
        return_scans=[("K1", "A", at(7), june(7), "P")],
        site=[("A", "D1")],
    )
    facts = {r.arrival_date.day: r for r in visits.visit_facts(t).collect()}
    assert sorted(facts) == [5, 12]
    assert (facts[5].sasc, facts[5].ontime_return, facts[5].signed_time) == (0, 1, None)
    assert (facts[12].sasc, facts[12].ontime_return, facts[12].return_vol) == (1, 0, 0)
    arrival_facts = visits.facts.arrival_facts(t)
    pay = {r.kpi: (r.current_payable, r.visit_payable, r.difference) for r in visits.visit_pay_correction(arrival_facts, visits.visit_facts(t)).collect()}
    # Today the signature also hides the return after the first visit, and two scans pay twice.
    assert pay == {"SASC KPI": (100, 50, -50), "Vendor return KPI": (0, 50, 50)}


def test_without_repeats_nothing_changes(spark):
    t = tables(
        spark,
        arrival=[(f"K{i}", "A", june(5), 0.0, at(5)) for i in range(4)],
        signed_scans=[("K1", "A", at(5), june(5)), ("K2", "A", at(6), june(6)), ("K3", "A", at(5), june(5))],
        return_scans=[("K0", "A", at(9), june(9), "P")],
        site=[("A", "D2")],
    )
    found = visits.visit_pay_correction(visits.facts.arrival_facts(t), visits.visit_facts(t)).collect()
    assert len(found) == 2 and all(r.difference == 0 and r.current_payable > 0 for r in found)


def test_scans_without_a_site_or_day_match_no_visit(spark):
    """Such rows break what the tables promise; they score as if the scan were missing."""
    arrivals = [("K1", None, june(5), 0.0, at(5)), ("K2", "A", None, 0.0, at(5)), ("K2", "A", june(6), 0.0, at(6))]
    signed = [("K1", None, at(5), june(5)), ("K2", "A", at(6), june(6))]
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["arrival"] = spark.createDataFrame(arrivals, nullable_schema("arrival"))
    frames["signed_scans"] = spark.createDataFrame(signed, nullable_schema("signed_scans"))
    found = {(r.waybill, r.arrival_date): r.signed_time for r in visits.visit_facts(tables_from_frames(frames)).collect()}
    assert found == {("K1", june(5)): None, ("K2", None): None, ("K2", june(6)): at(6)}
