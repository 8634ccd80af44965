"""What each opt-in correction of the KPI rules would change in pay, per site and month.

The default rules reproduce the bonus as it has always been computed, quirks
included; ``Policy`` can turn each correction on. Before adopting one, a team
wants to know whose pay it moves and by how much. This view prices the ledger
under the current rules and under each correction alone, side by side.

Plan shape: the weekend rule, the pending-return grace and the exempt-sender
hold only change flag expressions over the same joined arrival rows, so one
scan and one set of joins serves all of them: each joined row is expanded into
one small row per rule set inside the same stage and aggregated per (rule set,
site, day) before any shuffle. None of the three touches delivery KPIs, whose
counts are computed once and shared. De-duplicating scans changes the joins
themselves, so that rule set makes its own pass over the tables.
"""

from __future__ import annotations

from functools import reduce
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.operators import bonus, facts
from parcelscope.policy import DEFAULT, SASC, VENDOR_RETURN, Policy
from parcelscope.sources.tables import Tables

CURRENT = "current"
WEEKEND_RULE = "weekend_rule"
PENDING_GRACE = "pending_grace"
EXEMPT_HOLD = "exempt_hold"
DEDUPE_SCANS = "dedupe_scans"
RULE_SETS = (CURRENT, WEEKEND_RULE, PENDING_GRACE, EXEMPT_HOLD, DEDUPE_SCANS)
# Rule sets that differ from the current rules only in arrival flag expressions.
ARRIVAL_ONLY = (CURRENT, WEEKEND_RULE, PENDING_GRACE, EXEMPT_HOLD)


def rule_set_policies(policy: Policy = DEFAULT, hold_days: int = 30) -> dict[str, Policy]:
    """The policy of each rule set: the given one, and it with one correction turned on."""
    return {
        CURRENT: policy,
        WEEKEND_RULE: policy.with_(weekend_by_site_type=True),
        PENDING_GRACE: policy.with_(pending_return_grace=True),
        EXEMPT_HOLD: policy.with_(exempt_hold_days=hold_days),
        DEDUPE_SCANS: policy.with_(dedupe_scans=True),
    }


def _arrival_scores(policy: Policy) -> Column:
    """Population membership and hits of the two arrival KPIs under ``policy``, as one struct."""
    cols = facts.arrival_flag_columns(policy)
    return F.struct(
        bonus.sasc_population(policy).alias("sasc_pop"),
        cols["sasc"].alias("sasc"),
        bonus.return_population(policy).alias("ret_pop"),
        cols["ontime_return"].alias("ontime_return"),
    )


def arrival_rule_set_counts(t: Tables, policies: dict[str, Policy]) -> DataFrame:
    """SASC and vendor-return counts per (rule set, site, day) from one pass over the joined arrivals.

    Every policy must share the joins of the first (same ``dedupe_scans``);
    they may differ in flag rules. Columns: rule_set, kpi, site, kpi_date, hits,
    total, bonus_volume; a KPI with an empty population gives no row.
    """
    base = next(iter(policies.values()))
    if any(p.dedupe_scans != base.dedupe_scans or p.missort_type != base.missort_type for p in policies.values()):
        raise ValueError("rule sets sharing one pass must share the joins")
    fixed = facts.arrival_flag_columns(base)
    m = facts.arrival_matches(t, base).select(
        "*", *[fixed[c].alias(c) for c in ("wrong_sorting_flag", "shipment_type", "pickupsite_flag", "sender_flag", "parcel_type")]
    )
    scored = F.array(
        *[F.struct(F.lit(name).alias("rule_set"), _arrival_scores(p).alias("s")) for name, p in policies.items()]
    )
    rows = m.select(
        F.col("site_name").alias("site"),
        F.col("arrival_date").alias("kpi_date"),
        (F.col("parcel_type") == "Prepaid").alias("prepaid"),
        F.inline(scored),
    )
    s = F.col("s")
    sums = rows.groupBy("rule_set", "site", "kpi_date").agg(
        F.count_if(s["sasc_pop"]).cast("long").alias("n_sasc"),
        F.sum(F.when(s["sasc_pop"], s["sasc"]).otherwise(0)).cast("long").alias("h_sasc"),
        F.count_if(s["sasc_pop"] & F.col("prepaid") & (s["sasc"] == 1)).cast("long").alias("v_sasc"),
        F.count_if(s["ret_pop"]).cast("long").alias("n_ret"),
        F.sum(F.when(s["ret_pop"], s["ontime_return"]).otherwise(0)).cast("long").alias("h_ret"),
        F.count_if(s["ret_pop"] & F.col("prepaid") & (s["ontime_return"] == 1)).cast("long").alias("v_ret"),
    )
    entries = F.array(
        F.struct(
            F.lit(SASC).alias("kpi"),
            F.col("h_sasc").alias("hits"),
            F.col("n_sasc").alias("total"),
            F.col("v_sasc").alias("bonus_volume"),
        ),
        F.struct(
            F.lit(VENDOR_RETURN).alias("kpi"),
            F.col("h_ret").alias("hits"),
            F.col("n_ret").alias("total"),
            F.col("v_ret").alias("bonus_volume"),
        ),
    )
    return (
        sums.select("rule_set", "site", "kpi_date", F.inline(entries))
        .where(F.col("total") > 0)
        .select("rule_set", "kpi", "site", "kpi_date", "hits", "total", "bonus_volume")
    )


def _priced(counts: DataFrame, policy: Policy) -> DataFrame:
    target, unit = bonus.target_columns(policy)
    return counts.select(
        "rule_set",
        "kpi",
        "site",
        rules.month_of(F.col("kpi_date")).alias("month"),
        rules.payout(F.col("hits"), F.col("total"), target, F.col("bonus_volume"), unit).alias("payable"),
    )


def correction_payout_impact(t: Tables, policy: Policy = DEFAULT, hold_days: int = 30) -> DataFrame:
    """Monthly pay per site and KPI under the current rules and under each correction alone.

    Columns: month, site, kpi, current, weekend_rule, pending_grace,
    exempt_hold, dedupe_scans. Each is the month's summed pay under that rule
    set (a NULL pay counts as 0; a KPI with no ledger row under a rule set
    pays 0). Targets and unit pay are the policy's for every rule set.
    """
    policies = rule_set_policies(policy, hold_days)
    shared = {name: policies[name] for name in ARRIVAL_ONLY}
    arrival = arrival_rule_set_counts(t, shared)
    # Delivery KPIs do not depend on the three flag corrections: count them
    # once and label the rows with every rule set that shares them.
    delivery = bonus.delivery_kpi_counts(facts.delivery_facts(t, policy), policy).select(
        F.explode(F.array(*[F.lit(n) for n in ARRIVAL_ONLY])).alias("rule_set"), *bonus.COUNT_COLUMNS
    )
    deduped_policy = policies[DEDUPE_SCANS]
    deduped = bonus.kpi_counts(
        facts.arrival_facts(t, deduped_policy), facts.delivery_facts(t, deduped_policy), deduped_policy
    ).select(F.lit(DEDUPE_SCANS).alias("rule_set"), *bonus.COUNT_COLUMNS)
    ledger = _priced(arrival.unionByName(delivery).unionByName(deduped), policy)
    return (
        ledger.groupBy("month", "site", "kpi")
        .pivot("rule_set", list(RULE_SETS))
        .agg(F.sum(F.coalesce("payable", F.lit(0))).cast("long"))
        .fillna(0, list(RULE_SETS))
        .select("month", "site", "kpi", *[F.col(n).cast("long").alias(n) for n in RULE_SETS])
    )


# The corrections that share a site's change in pay, in the order of their bits in a rule set's number.
SHARING = ("weekend", "pending", "hold", "repeats")


def correction_pay_shares(t: Tables, policy: Policy = DEFAULT, hold_days: int = 30) -> DataFrame:
    """Each site's change in pay under all four corrections, divided fairly among them.

    Corrections affect one another: what the hold period is worth depends on whether
    repeated returns count. A correction's share is the change it makes when switched on,
    averaged over all orders of switching on the four (its Shapley value). So the shares
    of a site add up to its pay under all four minus its pay today. All 16 rule sets are
    scored in two passes over the tables, as only de-duplication changes the joins; every
    ledger row then adds its pay to the four shares with a fixed weight.
    """
    parts = []
    for repeats in (False, True):
        sets = {}
        for bits in range(8):
            sets[str(bits + 8 * repeats)] = policy.with_(
                weekend_by_site_type=bool(bits & 1),
                pending_return_grace=bool(bits & 2),
                exempt_hold_days=hold_days if bits & 4 else None,
                dedupe_scans=repeats,
            )
        base = policy.with_(dedupe_scans=repeats)
        delivery = bonus.delivery_kpi_counts(facts.delivery_facts(t, base), base)
        shared = delivery.select(F.explode(F.array(*[F.lit(n) for n in sets])).alias("rule_set"), *bonus.COUNT_COLUMNS)
        parts += [arrival_rule_set_counts(t, sets), shared]
    paid = _priced(reduce(DataFrame.unionByName, parts), policy)
    per_set = paid.groupBy("site", "rule_set").agg(F.sum(F.coalesce("payable", F.lit(0))).alias("payable"))

    def weight(number: int, bit: int) -> int:
        """Of the 24 orders, those in which the correction comes right after, or right before, this rule set."""
        on = number.bit_count()
        return factorial(on - 1) * factorial(4 - on) if number & bit else -factorial(on) * factorial(3 - on)

    def share(bit: int) -> Column:
        weights = F.create_map(*[F.lit(x) for n in range(16) for x in (str(n), weight(n, bit))])
        return F.sum(F.col("payable") * weights[F.col("rule_set")]) / 24

    shares = F.array(*[F.struct(F.lit(name).alias("correction"), F.col(name).alias("pay_share")) for name in SHARING])
    sums = per_set.groupBy("site").agg(*[share(1 << i).alias(name) for i, name in enumerate(SHARING)])
    return sums.select("site", F.inline(shares))
