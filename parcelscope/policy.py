"""Business constants of the KPI and bonus rules, with opt-in corrections.

The defaults reproduce the bonus job exactly as it has always been computed,
including its known quirks; each ``fix_*``-style flag turns one correction on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Vendors whose parcels are held 30 days at the site; matched exactly.
EXEMPT_SENDERS = ("OPAY", "FAIRMONEY", "KUDA", "CARBON", "OPAY AGENT")

# Ledger KPI labels, in the order the ledger stacks them.
SASC = "SASC KPI"
VENDOR_RETURN = "Vendor return KPI"
COD = "COD"
PREPAID = "Prepaid"
OPEN_RUNSHEET = "Open Runsheet"
KPI_LABELS = (SASC, VENDOR_RETURN, COD, PREPAID, OPEN_RUNSHEET)


@dataclass(frozen=True)
class Target:
    """A KPI target in whole percent and the pay per bonus parcel when it is met."""

    pct: int
    unit_pay: int


def default_targets() -> dict[str, Target]:
    return {
        SASC: Target(50, 50),
        VENDOR_RETURN: Target(95, 50),
        COD: Target(50, 70),
        PREPAID: Target(85, 50),
        OPEN_RUNSHEET: Target(98, 50),
    }


@dataclass(frozen=True)
class Policy:
    """Every constant the KPI and bonus rules use.

    Options that change results, all off by default:

    * ``weekend_by_site_type``: Saturday arrivals at type-D2 sites are due on
      Monday. By default the Saturday allowance is tested against the site
      *name* ``D2``, so ordinary D2 sites get no extra weekend time.
    * ``pending_return_grace``: an unsigned parcel with no return scan, at most
      ``return_days`` old on ``as_of``, counts as returned on time.
    * ``exempt_hold_days``: measure exempt senders against their hold period
      instead of leaving them out of the vendor-return KPI.
    * ``dedupe_scans``: reduce repeated signature, return and sender rows to one
      per join key before matching, so repeats no longer multiply volumes.
    """

    missort_type: str = "Wrong Sorting"
    next_day_site_type: str = "D2"
    next_day_site_name: str = "D2"
    next_day_allowance: int = 1
    saturday_allowance: int = 2
    return_days: int = 7
    as_of: dt.date = dt.date(2023, 7, 31)
    exempt_senders: tuple[str, ...] = EXEMPT_SENDERS
    economy_suffixes: tuple[str, ...] = ("E", "ES")
    targets: dict[str, Target] = field(default_factory=default_targets)
    weekend_by_site_type: bool = False
    pending_return_grace: bool = False
    exempt_hold_days: int | None = None
    dedupe_scans: bool = False

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    def target(self, kpi: str) -> Target:
        return self.targets[kpi]


DEFAULT = Policy()
