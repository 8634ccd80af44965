"""The shares of the rule corrections add up, and equal a direct average over all orders."""

from itertools import permutations

from pyspark.sql import functions as F

from parcelscope.operators import corrections
from parcelscope.plans.jobs import ledger_of
from parcelscope.policy import DEFAULT
from parcelscope.sources.tables import load_tables

CHANGES = {
    "weekend": {"weekend_by_site_type": True},
    "pending": {"pending_return_grace": True},
    "hold": {"exempt_hold_days": 30},
    "repeats": {"dedupe_scans": True},
}


def test_shares_are_the_average_change_over_all_orders(spark, small_dir):
    t = load_tables(spark, small_dir)
    site = t.arrival.groupBy("site_name").count().orderBy(F.desc("count")).first().site_name
    t = t.with_tables(arrival=t.arrival.where(F.col("site_name") == site), delivery=t.delivery.where(F.col("site") == site))
    pay = {}

    def paid(on: frozenset) -> int:
        if on not in pay:
            policy = DEFAULT.with_(**{k: v for c in on for k, v in CHANGES[c].items()})
            pay[on] = ledger_of(t, policy).agg(F.coalesce(F.sum("payable"), F.lit(0))).first()[0]
        return pay[on]

    want = dict.fromkeys(CHANGES, 0.0)
    for order in permutations(CHANGES):
        for i, c in enumerate(order):
            want[c] += (paid(frozenset(order[: i + 1])) - paid(frozenset(order[:i]))) / 24
    got = {r.correction: r.pay_share for r in corrections.correction_pay_shares(t).collect()}
    assert {c: round(v, 6) for c, v in got.items()} == {c: round(v, 6) for c, v in want.items()}
    assert any(want.values())
    assert round(sum(got.values()), 6) == paid(frozenset(CHANGES)) - paid(frozenset())
