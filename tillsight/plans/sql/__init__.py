"""Reference SQL (DuckDB dialect) stating what each job returns.

The ``.sql`` files beside this module are independent, declarative
statements of the job results over the raw tables registered as views under
their own names.  Tests run them in DuckDB and compare with the Spark jobs.
``*_views.sql`` files hold shared named subqueries; every other file is the
final ``SELECT`` of one job, named after it.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from tillsight.plans.config import DEFAULT_RUN, RunConfig

_HERE = Path(__file__).parent
#: Jobs that report over more than the run's window.
OWN_WINDOWS = {"active_customer_trend": (dt.date(2021, 1, 1), dt.date(2024, 12, 31))}
_VIEW_FILES = ("sales_mart_views.sql", "feature_views.sql")


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_views"))


def reference_query(name: str, cfg: RunConfig = DEFAULT_RUN, body: str | None = None, **params) -> str:
    """Full DuckDB statement for job ``name`` with the run's parameters.

    ``body`` replaces the job's own final ``SELECT`` (for statements kept
    elsewhere that build on the shared named subqueries).
    """
    start, end = OWN_WINDOWS.get(name, (cfg.start, cfg.end))
    values = {
        "start": start.isoformat(), "end": end.isoformat(), "brand": cfg.brand,
        "region": cfg.region, "as_of": cfg.end.isoformat(),
        "cutoff": cfg.new_joiner_cutoff.isoformat(), "run_date": cfg.as_of.isoformat(),
    }
    values.update({k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()})
    views = []
    for f in _VIEW_FILES:
        p = _HERE / f
        if p.exists():
            text = "\n".join(line for line in p.read_text().splitlines()
                             if not line.lstrip().startswith("--"))
            views.append(text.strip().rstrip(","))
    if body is None:
        body = (_HERE / f"{name}.sql").read_text()
    return Template("WITH " + ",\n".join(views) + "\n" + body).substitute(values)
