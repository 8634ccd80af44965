"""Hand-worked cases of the KPI rules, on small tables the test builds.

Every waybill, site and sender below is made up for the test. Dates are in July
2023: the 3rd is a Monday and the 8th a Saturday. Sites: NEAR (type D1), FAR
(type D2), a site literally named D2 (type D2), UNTYPED (no type); LOST is used
in scans but missing from the site table.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators import bonus, corrections, facts, operations, ranking
from parcelscope.plans import jobs
from parcelscope.policy import DEFAULT
from parcelscope.sources import schema as S
from parcelscope.sources.tables import Tables


def d(day: int, month: int = 7) -> dt.date:
    return dt.date(2023, month, day)


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 7, day, hour)


# (waybill, site, arrival day, cod, signature days, return (day, pickup site) or None, sender or None)
ARRIVALS = [
    ("ARR01", "NEAR", 3, 0.0, [3], None, None),
    ("ARR02", "NEAR", 3, 1500.0, [3], None, None),
    ("ARR03", "NEAR", 3, 0.0, [4], None, None),
    ("ARR04E", "NEAR", 3, 0.0, [3], None, None),
    ("ARR05", "NEAR", 3, 0.0, [], None, None),
    ("ARR06", "NEAR", 3, 0.0, [], (10, "ORIGIN"), None),
    ("ARR07", "NEAR", 3, 0.0, [], (11, "NEAR"), None),
    ("ARR08", "FAR", 3, 0.0, [4], None, None),
    ("ARR09", "FAR", 3, 0.0, [2], None, None),
    ("ARR10", "FAR", 8, 0.0, [10], None, None),
    ("ARR11", "D2", 8, 0.0, [10], None, None),
    ("ARR12", "LOST", 3, 0.0, [3], None, None),
    ("ARR13", "UNTYPED", 3, 0.0, [3, 3], None, None),
    ("ARR14", "NEAR", 28, 0.0, [], None, None),
    ("ARR15", "NEAR", 5, 0.0, [], (25, "ORIGIN"), "KUDA"),
    ("ARR16", "NEAR", 5, 0.0, [], (6, "ORIGIN"), "kuda"),
    ("ARR17", "NEAR", 5, 900.0, [], (6, "ORIGIN"), None),
]

# (waybill, site, attempt day, amount row: cod value, None for a NULL cod, "none" for no row)
DELIVERIES = [
    ("DEL01", "NEAR", 3, 0.0),
    ("DEL02", "NEAR", 3, 500.0),
    ("DEL03", "NEAR", 3, "none"),
    ("DEL04", "NEAR", 4, 0.0),
    ("DEL05ES", "NEAR", 4, 0.0),
    ("DEL06", "FAR", 3, None),
    ("DEL07", "FAR", 4, 0.0),
    ("DEL08", "FAR", 5, 200.0),
]
DELIVERY_SIGNATURES = [("DEL01", "NEAR", 3), ("DEL02", "NEAR", 3), ("DEL04", "NEAR", 4), ("DEL05ES", "NEAR", 5),
                       ("DEL06", "FAR", 3), ("DEL07", "NEAR", 4)]
DELIVERY_ISSUES = [("DEL03", "NEAR", "Customer Unavailable", 3), ("DEL03", "NEAR", "Rescheduled", 3),
                   ("DEL05ES", "NEAR", "Customer Unavailable", 5), ("DEL07", "FAR", "Customer Unavailable", 4)]


@pytest.fixture(scope="module")
def golden(spark):
    arrival, signed, returns, sender, issues, delivery, amount = [], [], [], [], [], [], []
    for wb, site, day, cod, signs, ret, snd in ARRIVALS:
        arrival.append((wb, site, d(day), cod, ts(day, 7)))
        for k, s in enumerate(signs):
            signed.append((wb, site, ts(s, 14 + k), d(s)))
        if ret:
            returns.append((wb, site, ts(ret[0], 17), d(ret[0]), ret[1]))
        if snd:
            sender.append((wb, snd))
    issues += [("ARR05", "NEAR", "Wrong Sorting", d(3)), ("ARR05", "NEAR", "Wrong Sorting", d(4))]
    for wb, site, day, cod in DELIVERIES:
        delivery.append((wb, site, d(day), ts(day, 9)))
        if cod != "none":
            amount.append((wb, cod))
    for wb, site, day in DELIVERY_SIGNATURES:
        signed.append((wb, site, ts(day, 14), d(day)))
    for wb, site, typ, day in DELIVERY_ISSUES:
        issues.append((wb, site, typ, d(day)))
    sites = [("NEAR", "D1"), ("FAR", "D2"), ("D2", "D2"), ("UNTYPED", None)]

    def frame(rows, table):
        return spark.createDataFrame(rows, S.nullable_schema(table))

    return Tables(
        arrival=frame(arrival, "arrival"),
        sender=frame(sender, "sender"),
        returns=frame(returns, "return_scans"),
        signed=frame(signed, "signed_scans"),
        issue_parcel=frame(issues, "issue_parcel"),
        delivery=frame(delivery, "delivery"),
        site=frame(sites, "site"),
        amount=frame(amount, "amount"),
    )


EXPECTED_LEDGER = {
    ("SASC KPI", "NEAR", d(3)): (1, 0.5, 50),
    ("SASC KPI", "NEAR", d(5)): (0, 0.0, 0),
    ("SASC KPI", "NEAR", d(28)): (0, 0.0, 0),
    ("SASC KPI", "FAR", d(3)): (2, 1.0, 100),
    ("SASC KPI", "FAR", d(8)): (0, 0.0, 0),
    ("SASC KPI", "D2", d(8)): (1, 1.0, 50),
    ("SASC KPI", "LOST", d(3)): (0, 0.0, 0),
    ("SASC KPI", "UNTYPED", d(3)): (2, 1.0, 100),
    ("Vendor return KPI", "NEAR", d(3)): (1, 0.3333, 0),
    ("Vendor return KPI", "NEAR", d(5)): (1, 1.0, 50),
    ("Vendor return KPI", "NEAR", d(28)): (0, 0.0, 0),
    ("Prepaid", "NEAR", d(3)): (1, 1.0, 50),
    ("Prepaid", "NEAR", d(4)): (1, 1.0, 50),
    ("Prepaid", "FAR", d(4)): (0, 0.0, 0),
    ("COD", "NEAR", d(3)): (1, 0.5, 70),
    ("COD", "FAR", d(3)): (1, 1.0, 70),
    ("COD", "FAR", d(5)): (0, 0.0, 0),
    ("Open Runsheet", "NEAR", d(3)): (1, 1.0, 50),
    ("Open Runsheet", "NEAR", d(4)): (1, 0.5, 0),
    ("Open Runsheet", "FAR", d(3)): (None, 1.0, None),
    ("Open Runsheet", "FAR", d(4)): (0, 1.0, 0),
    ("Open Runsheet", "FAR", d(5)): (None, 0.0, 0),
}


def _ledger_dict(df):
    return {(r.kpi, r.site, r.kpi_date): (r.bonus_volume, r.rate, r.payable) for r in df.collect()}


def test_golden_ledger(golden):
    assert _ledger_dict(jobs.ledger_of(golden)) == EXPECTED_LEDGER


def test_arrival_flags(golden):
    af = facts.arrival_facts(golden).groupBy("waybill").agg(
        F.count(F.lit(1)).alias("rows"), F.max("sasc").alias("sasc"), F.max("ontime_return").alias("ret"),
        F.max("wrong_sorting_flag").alias("ws"), F.max("pickupsite_flag").alias("pick"),
        F.max("sender_flag").alias("snd"), F.max("shipment_type").alias("ship"), F.max("parcel_type").alias("pt"),
    )
    got = {r.waybill: r for r in af.collect()}
    assert sum(r.rows for r in got.values()) == 18
    sasc_one = {"ARR01", "ARR02", "ARR04E", "ARR08", "ARR09", "ARR11", "ARR13"}
    assert {w for w, r in got.items() if r.sasc == 1} == sasc_one
    assert {w for w, r in got.items() if r.ret == 1} == {"ARR06", "ARR16", "ARR17"}
    assert {w for w, r in got.items() if r.ws == 1} == {"ARR05"}
    assert {w for w, r in got.items() if r.pick == 1} == {"ARR07"}
    assert {w for w, r in got.items() if r.snd == 1} == {"ARR15"}
    assert {w for w, r in got.items() if r.ship == "ECONOMY"} == {"ARR04E"}
    assert {w for w, r in got.items() if r.pt == "COD"} == {"ARR02", "ARR17"}
    assert got["ARR13"].rows == 2


def test_delivery_flags(golden):
    got = {r.waybill: r for r in facts.delivery_facts(golden).collect()}
    assert len(got) == 8
    assert {w for w, r in got.items() if r.cr == 1} == {"DEL01", "DEL02", "DEL04", "DEL06"}
    assert {w for w, r in got.items() if r.runsheet_closed == 1} == {"DEL01", "DEL02", "DEL03", "DEL04", "DEL06", "DEL07"}
    assert {w for w, r in got.items() if r.parcel_type == "COD"} == {"DEL02", "DEL03", "DEL06", "DEL08"}
    assert all(r.cr == r.volume_collected for r in got.values())


def test_policy_corrections(golden):
    weekend = DEFAULT.with_(weekend_by_site_type=True)
    af = facts.arrival_facts(golden, weekend)
    assert af.where("waybill = 'ARR10'").first().sasc == 1
    grace = DEFAULT.with_(pending_return_grace=True)
    assert facts.arrival_facts(golden, grace).where("waybill = 'ARR14'").first().ontime_return == 1
    hold = DEFAULT.with_(exempt_hold_days=30)
    assert facts.arrival_facts(golden, hold).where("waybill = 'ARR15'").first().ontime_return == 1
    dedupe = DEFAULT.with_(dedupe_scans=True)
    assert facts.arrival_facts(golden, dedupe).where("waybill = 'ARR13'").count() == 1


def test_monthly_totals_and_ranks(golden):
    monthly = ranking.monthly_site_bonus(jobs.ledger_of(golden))
    totals = {r.site: r.payable for r in monthly.collect()}
    assert totals == {"NEAR": 320, "FAR": 170, "UNTYPED": 100, "D2": 50, "LOST": 0}
    ranks = {r.site: r.rank for r in ranking.site_ranking(monthly).collect()}
    assert ranks == {"NEAR": 1, "FAR": 2, "UNTYPED": 3, "D2": 4, "LOST": 5}
    top = [r.site for r in ranking.top_sites(monthly, 2).orderBy("position").collect()]
    assert top == ["NEAR", "FAR"]
    bottom = [r.site for r in ranking.bottom_sites(monthly, 2).orderBy("position").collect()]
    assert bottom == ["LOST", "D2"]


@pytest.mark.parametrize(
    "hits,total,target,rate,pays",
    [
        (50, 101, 50, 0.4950, True),
        (49, 99, 50, 0.4949, False),
        (11, 13, 85, 0.8462, True),
        (169, 200, 85, 0.8450, True),
        (109, 129, 85, 0.8450, False),
        (18, 19, 95, 0.9474, True),
        (17, 18, 95, 0.9444, False),
        (39, 40, 98, 0.9750, True),
        (38, 39, 98, 0.9744, False),
        (57, 800, 50, 0.0713, False),
    ],
)
def test_rounding_cases(spark, hits, total, target, rate, pays):
    row = spark.createDataFrame([(hits, total)], "h long, n long").select(
        rules.rounded_rate(F.col("h"), F.col("n")).alias("rate"), rules.gate_met(F.col("h"), F.col("n"), target).alias("pays")
    ).first()
    assert row.rate == rate
    assert row.pays == pays


def test_exact_rounding_matches_fractions(spark):
    from fractions import Fraction

    pairs = [(h, n) for n in range(1, 130) for h in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "h long, n long").select(
        "h", "n", rules.rounded_rate(F.col("h"), F.col("n")).alias("rate"),
        *[rules.gate_met(F.col("h"), F.col("n"), t).alias(f"g{t}") for t in (50, 85, 95, 98)],
    )
    for r in df.collect():
        exact = Fraction(r.h, r.n)
        assert r.rate == float(int(exact * 10000 + Fraction(1, 2)) / Fraction(10000))
        pct = int(exact * 100 + Fraction(1, 2))
        for t in (50, 85, 95, 98):
            assert getattr(r, f"g{t}") == (pct >= t)


def _reasons(df) -> dict[str, set[tuple[str, str]]]:
    out: dict[str, set[tuple[str, str]]] = {}
    for r in df.select("waybill", "sasc_reason", "return_reason").collect():
        out.setdefault(r.waybill, set()).add((r.sasc_reason, r.return_reason))
    return out


def test_audit_trail_reasons(golden):
    got = _reasons(operations.parcel_sla_audit_trail(golden))
    assert got["ARR01"] == {("same_day", "signed")}
    assert got["ARR03"] == {("outside_allowance", "signed")}
    assert got["ARR05"] == {("unsigned", "not_returned")}
    assert got["ARR06"] == {("unsigned", "returned_on_time")}
    assert got["ARR07"] == {("unsigned", "returned_late")}
    assert got["ARR08"] == {("next_day", "signed")}
    assert got["ARR09"] == {("next_day", "signed")}
    assert got["ARR10"] == {("outside_allowance", "signed")}
    assert got["ARR11"] == {("saturday_allowance", "signed")}
    assert got["ARR12"] == {("site_not_listed", "signed")}
    assert got["ARR13"] == {("same_day", "signed")}
    assert got["ARR15"] == {("unsigned", "returned_late")}

    weekend = _reasons(operations.parcel_sla_audit_trail(golden, DEFAULT.with_(weekend_by_site_type=True)))
    assert weekend["ARR10"] == {("saturday_allowance", "signed")}
    grace = _reasons(operations.parcel_sla_audit_trail(golden, DEFAULT.with_(pending_return_grace=True)))
    assert grace["ARR14"] == {("unsigned", "pending_within_grace")}
    hold = _reasons(operations.parcel_sla_audit_trail(golden, DEFAULT.with_(exempt_hold_days=30)))
    assert hold["ARR15"] == {("unsigned", "returned_on_time")}


@pytest.mark.parametrize(
    "policy",
    [
        DEFAULT,
        DEFAULT.with_(weekend_by_site_type=True),
        DEFAULT.with_(pending_return_grace=True),
        DEFAULT.with_(exempt_hold_days=30),
        DEFAULT.with_(dedupe_scans=True),
    ],
    ids=["default", "weekend", "grace", "hold", "dedupe"],
)
def test_audit_trail_agrees_with_facts(golden, policy):
    audit = operations.parcel_sla_audit_trail(golden, policy)
    af = facts.arrival_facts(golden, policy)
    assert audit.count() == af.count()
    bad = audit.where(
        (F.col("sasc") == 1) != F.col("sasc_reason").isin(*rules.SASC_PASS_REASONS)
    ).union(
        audit.where((F.col("ontime_return") == 1) != F.col("return_reason").isin(*rules.RETURN_PASS_REASONS))
    )
    assert bad.count() == 0
    paid = audit.groupBy("waybill").agg(F.sum("sasc").alias("s"), F.sum("ontime_return").alias("r"))
    want = af.groupBy("waybill").agg(F.sum("sasc").alias("s"), F.sum("ontime_return").alias("r"))
    assert paid.exceptAll(want).count() == 0 and want.exceptAll(paid).count() == 0


def test_correction_impact_equals_separate_ledgers(golden):
    impact = corrections.correction_payout_impact(golden)
    got = {(r.site, r.kpi): r.asDict() for r in impact.collect()}
    for name, policy in corrections.rule_set_policies().items():
        ledger = jobs.ledger_of(golden, policy)
        want = {
            (r.site, r.kpi): r.pay
            for r in ledger.groupBy("site", "kpi").agg(F.sum(F.coalesce("payable", F.lit(0))).alias("pay")).collect()
        }
        for key, row in got.items():
            assert row[name] == want.get(key, 0), (name, key)
        assert set(want) <= set(got)
    # The weekend rule pays FAR for its Saturday arrival signed on Monday.
    assert got[("FAR", "SASC KPI")]["weekend_rule"] > got[("FAR", "SASC KPI")]["current"]
