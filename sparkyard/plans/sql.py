"""All reference SQL statements of the jobs, keyed by job name."""

from __future__ import annotations

import importlib

SQL_MODULES = ["bikeshare_sql", "languages_sql", "taxi_sql", "cars_sql", "documents_sql"]


def reference_sql_all() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in SQL_MODULES:
        try:
            mod = importlib.import_module(f"sparkyard.plans.{name}")
        except ModuleNotFoundError:
            continue
        out.update(mod.REFERENCE_SQL)
    return out
