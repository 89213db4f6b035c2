"""Run settings shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class WarehouseConfig:
    """Settings of one warehouse build.

    as_of            reporting date; open employments run to the end of its month
    calendar_start   first day of the calendar dimension
    calendar_end     last day of the calendar dimension
    min_team         teams smaller than this have their rates suppressed
    executive_levels job levels that need no manager
    broadcast_max_rows  a dimension or lookup side is broadcast only when its
                     counted row number is at most this; larger sides are
                     joined with a shuffle (sort-merge, AQE skew splitting)
    """

    as_of: dt.date = dt.date(2025, 12, 31)
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    min_team: int = 5
    executive_levels: tuple[str, ...] = ("Executive",)
    broadcast_max_rows: int = 2_000_000
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def key(self) -> str:
        return "|".join(
            str(v)
            for v in (
                self.as_of,
                self.calendar_start,
                self.calendar_end,
                self.min_team,
                ",".join(self.executive_levels),
            )
        )


DEFAULT_CONFIG = WarehouseConfig()
