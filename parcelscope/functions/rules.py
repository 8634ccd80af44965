"""Column expressions for the parcel-level flags and the bonus arithmetic.

Everything here is a built-in Spark ``Column`` expression, so it compiles into
whole-stage code generation and never leaves the JVM. Flags are integers 0/1
and never NULL: a condition that is unknown falls through to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.policy import Policy


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_saturday(day: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    return F.dayofweek(day) == 7


def iso_weekday(day: Column) -> Column:
    """ISO day of week, 1 Monday to 7 Sunday."""
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Signed whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)


def month_of(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


# ---- arrival flags -------------------------------------------------------


def arrival_parcel_type(cod: Column) -> Column:
    """'COD' when the arrival scan carries cash to collect, else 'Prepaid'."""
    return F.when(cod > 0, F.lit("COD")).otherwise(F.lit("Prepaid"))


def shipment_type(waybill: Column, policy: Policy) -> Column:
    """'ECONOMY' when the waybill ends in an economy suffix (case-sensitive)."""
    cond = None
    for suffix in policy.economy_suffixes:
        test = waybill.endswith(suffix)
        cond = test if cond is None else (cond | test)
    return F.when(cond, F.lit("ECONOMY")).otherwise(F.lit("STANDARD"))


def sasc_flag(
    site_key: Column, site_type: Column, arrived: Column, signed: Column, policy: Policy
) -> Column:
    """1 when the parcel was signed for within its site's same-day SLA.

    ``site_key`` is the matched site row's own key (NULL when the site is not in
    ``site``), ``signed`` the matched signature's day (NULL when unsigned).

    As historically computed: next-day sites get ``next_day_allowance`` days
    except on Saturday; the Saturday allowance applies to the site *named*
    ``next_day_site_name``; every other known site must sign the same day.
    With ``policy.weekend_by_site_type`` the Saturday allowance goes to every
    type-D2 site and the site name carries no meaning.
    """
    lag = days_between(signed, arrived)
    sat = is_saturday(arrived)
    next_day = site_type == policy.next_day_site_type
    if policy.weekend_by_site_type:
        cond = (
            (next_day & ~sat & (lag <= policy.next_day_allowance))
            | (next_day & sat & (lag <= policy.saturday_allowance))
            | (site_key.isNotNull() & ~F.coalesce(next_day, F.lit(False)) & (lag == 0))
        )
        return flag(cond)
    named = site_key == policy.next_day_site_name
    return (
        F.when(next_day & ~sat & (lag <= policy.next_day_allowance), F.lit(1))
        .when(named & sat & (lag <= policy.saturday_allowance), F.lit(1))
        .when((site_key != policy.next_day_site_name) & (signed == arrived), F.lit(1))
        .otherwise(F.lit(0))
    )


# Reasons ``sasc_reason`` gives; the first three are the ones that pass.
SASC_PASS_REASONS = ("next_day", "saturday_allowance", "same_day")
SASC_FAIL_REASONS = ("unsigned", "site_not_listed", "outside_allowance")


def sasc_reason(
    site_key: Column, site_type: Column, arrived: Column, signed: Column, policy: Policy
) -> Column:
    """Which branch of ``sasc_flag`` decided a fact row, as a label.

    Passing rows name the allowance that covered them; failing rows say why
    none did: no signature, a site not on record, or a signature outside every
    allowance that applies. ``sasc_flag`` is 1 exactly when the label is one of
    ``SASC_PASS_REASONS``.
    """
    lag = days_between(signed, arrived)
    sat = is_saturday(arrived)
    next_day = site_type == policy.next_day_site_type
    if policy.weekend_by_site_type:
        passing = (
            F.when(next_day & ~sat & (lag <= policy.next_day_allowance), F.lit("next_day"))
            .when(next_day & sat & (lag <= policy.saturday_allowance), F.lit("saturday_allowance"))
            .when(site_key.isNotNull() & ~F.coalesce(next_day, F.lit(False)) & (lag == 0), F.lit("same_day"))
        )
    else:
        named = site_key == policy.next_day_site_name
        passing = (
            F.when(next_day & ~sat & (lag <= policy.next_day_allowance), F.lit("next_day"))
            .when(named & sat & (lag <= policy.saturday_allowance), F.lit("saturday_allowance"))
            .when((site_key != policy.next_day_site_name) & (signed == arrived), F.lit("same_day"))
        )
    return (
        passing.when(signed.isNull(), F.lit("unsigned"))
        .when(site_key.isNull(), F.lit("site_not_listed"))
        .otherwise(F.lit("outside_allowance"))
    )


# Reasons ``return_reason`` gives; the first two are the ones that pass.
RETURN_PASS_REASONS = ("returned_on_time", "pending_within_grace")
RETURN_FAIL_REASONS = ("signed", "not_returned", "returned_late")


def return_reason(
    signed_time: Column,
    arrived: Column,
    returned: Column,
    policy: Policy,
    exempt: Column | None = None,
) -> Column:
    """Which branch of ``ontime_return_flag`` decided a fact row, as a label.

    ``ontime_return_flag`` is 1 exactly when the label is one of
    ``RETURN_PASS_REASONS``.
    """
    limit: Column = F.lit(policy.return_days)
    if policy.exempt_hold_days is not None and exempt is not None:
        limit = F.when(exempt == 1, F.lit(policy.exempt_hold_days)).otherwise(limit)
    out = F.when(signed_time.isNotNull(), F.lit("signed")).when(
        days_between(returned, arrived) <= limit, F.lit("returned_on_time")
    )
    if policy.pending_return_grace:
        pending = returned.isNull() & (days_between(F.lit(policy.as_of), arrived) <= limit)
        out = out.when(pending, F.lit("pending_within_grace"))
    return out.when(returned.isNull(), F.lit("not_returned")).otherwise(F.lit("returned_late"))


def ontime_return_flag(
    signed_time: Column,
    arrived: Column,
    returned: Column,
    policy: Policy,
    exempt: Column | None = None,
) -> Column:
    """1 when an unsigned parcel was returned at most ``return_days`` after arrival.

    The lag has no lower bound: a return scan dated before the arrival passes.
    With ``policy.exempt_hold_days`` and ``exempt`` given, exempt senders are
    measured against their hold period instead. With
    ``policy.pending_return_grace``, an unsigned parcel with no return scan
    passes while it is no older than its limit on ``policy.as_of``.
    """
    limit: Column = F.lit(policy.return_days)
    if policy.exempt_hold_days is not None and exempt is not None:
        limit = F.when(exempt == 1, F.lit(policy.exempt_hold_days)).otherwise(limit)
    unsigned = signed_time.isNull()
    cond = unsigned & (days_between(returned, arrived) <= limit)
    if policy.pending_return_grace:
        pending = unsigned & returned.isNull() & (days_between(F.lit(policy.as_of), arrived) <= limit)
        cond = cond | pending
    return flag(cond)


def exempt_sender_flag(sender: Column, policy: Policy) -> Column:
    """1 for the vendors whose parcels are held 30 days; exact, case-sensitive match."""
    return flag(sender.isin(*policy.exempt_senders))


# ---- delivery flags ------------------------------------------------------


def delivery_parcel_type(amount_cod: Column) -> Column:
    """'Prepaid' when the cash-due record says nothing is due, else 'COD'.

    A missing amount row or a NULL amount counts as COD.
    """
    return F.when(amount_cod <= 0, F.lit("Prepaid")).otherwise(F.lit("COD"))


# ---- bonus arithmetic ----------------------------------------------------
#
# Rates and gates round the exact fraction hits/total half away from zero.
# Both are computed in integers, so no floating-point division decides pay.


def int_div(num: Column, den: Column) -> Column:
    """Exact integer division of two non-negative longs (SQL ``div``)."""
    return F.call_function("div", num.cast("long"), den.cast("long"))


def rounded_rate(hits: Column, total: Column, places: int = 4) -> Column:
    """hits/total rounded half away from zero to ``places`` decimals, as a double.

    For non-negative hits and positive total this is
    (2 * 10^places * hits + total) div (2 * total), scaled back by 10^places.
    """
    scale = 10**places
    num = F.lit(2 * scale) * hits.cast("long") + total.cast("long")
    return (int_div(num, F.lit(2) * total.cast("long")) / F.lit(float(scale))).cast("double")


def gate_met(hits: Column, total: Column, target_pct: int | Column) -> Column:
    """True when hits/total rounded half away from zero to 2 places reaches target_pct/100.

    round2(h/n) >= T/100  <=>  floor((200h + n) / 2n) >= T  <=>  200h >= (2T - 1) n.
    """
    t = target_pct if isinstance(target_pct, Column) else F.lit(int(target_pct))
    return F.lit(200) * hits.cast("long") >= (F.lit(2) * t - F.lit(1)).cast("long") * total.cast("long")


def payout(hits: Column, total: Column, target_pct: int | Column, volume: Column, unit_pay: int | Column) -> Column:
    """volume * unit_pay when the gate is met, else 0; a NULL volume stays NULL when met."""
    unit = unit_pay if isinstance(unit_pay, Column) else F.lit(int(unit_pay))
    return F.when(gate_met(hits, total, target_pct), volume.cast("long") * unit.cast("long")).otherwise(F.lit(0).cast("long"))
