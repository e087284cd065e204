"""Business constants of the tip pool, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class PoolSettings:
    """Parameters every job shares.

    auto_gratuity_rate: share of gross sales added to the pool (19 %).
    expected_shift_hours: a completed shift shorter than this is an early clock-out.
    reconciliation_tolerance: largest accepted gap between a pool and its payouts.
    """

    auto_gratuity_rate: Decimal = Decimal("0.19")
    expected_shift_hours: Decimal = Decimal("8")
    reconciliation_tolerance: Decimal = Decimal("0.02")
    audit_event_type: str = "mid_shift_clockout"


DEFAULT_SETTINGS = PoolSettings()
