"""Run parameters and the reporting window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# scope of the standard run: store brand and region of the report
DEFAULT_BRAND = "CM"
DEFAULT_REGION = "HK"
# first purchase on or after this day makes a customer a new joiner
DEFAULT_NEW_JOINER_CUTOFF = dt.date(2023, 1, 1)
# as-of day of the standard run; the window is the twelve months before it
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def run_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Twelve full calendar months before the month of ``as_of``.

    start = first day of the month one year before; end = last day of the
    previous month.  For 2025-01-15 this is 2024-01-01 .. 2024-12-31.
    """
    start = dt.date(as_of.year - 1, as_of.month, 1)
    first_of_month = dt.date(as_of.year, as_of.month, 1)
    end = first_of_month - dt.timedelta(days=1)
    return start, end


def report_folder(window_end: dt.date) -> str:
    """Quarter folder of a report, ``{year}/Q{quarter}`` of the window end."""
    return f"{window_end.year}/Q{(window_end.month - 1) // 3 + 1}"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one periodic run.

    ``marts_dir`` names a folder written by ``mart_jobs.write_marts`` with the
    same parameters.  Jobs then read its transaction and first-purchase marts
    instead of building them from sales lines.  ``lines_dir`` names a folder
    written by ``mart_jobs.write_clean_lines``; marts are then built from its
    months instead of the raw lines.
    """

    as_of: dt.date = DEFAULT_AS_OF
    brand: str = DEFAULT_BRAND
    region: str = DEFAULT_REGION
    new_joiner_cutoff: dt.date = DEFAULT_NEW_JOINER_CUTOFF
    exclude_staff: bool = False
    window: tuple[dt.date, dt.date] | None = field(default=None)
    marts_dir: str | None = None
    lines_dir: str | None = None

    @property
    def start(self) -> dt.date:
        return (self.window or run_window(self.as_of))[0]

    @property
    def end(self) -> dt.date:
        return (self.window or run_window(self.as_of))[1]


DEFAULT_RUN = RunConfig()
