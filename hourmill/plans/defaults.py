"""Default date and timestamp arguments for plans."""

from __future__ import annotations

from datetime import date, datetime

HISTORY_START = datetime(2025, 12, 1)
HISTORY_END = datetime(2026, 3, 1)
REFRESH_DAY = date(2026, 1, 20)
OVERLAPPING_DAYS = (date(2026, 1, 19), date(2026, 1, 20), date(2026, 1, 21))
ROLLBACK_CUTOFF = datetime(2026, 2, 22)
LAST_TRAINING_DAY = date(2026, 1, 31)
