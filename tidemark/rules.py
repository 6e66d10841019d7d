"""Business rules shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Settings that decide what counts as a clean, valid order.

    valid_from / valid_to: inclusive range of order days accepted by staging; earlier
    days are 'old_date', later days 'future_date'.
    revenue_statuses: statuses that count as earned revenue.
    near_zero_threshold: cancelled orders from 0 up to this amount are flagged.
    lookback_days: how far before the high-water mark incremental selection looks.
    unknown_country: country used for orders with no known customer or country.
    unknown_category: category used for lines with no known product or category.
    """

    valid_from: dt.date = dt.date(2024, 1, 1)
    valid_to: dt.date = dt.date(2024, 3, 31)
    revenue_statuses: tuple[str, ...] = ("completed", "shipped")
    completed_status: str = "completed"
    cancelled_status: str = "cancelled"
    near_zero_threshold: Decimal = Decimal("0.01")
    lookback_days: int = 30
    unknown_country: str = "UNKNOWN"
    unknown_category: str = "UNKNOWN"


DEFAULT_RULES = Rules()
