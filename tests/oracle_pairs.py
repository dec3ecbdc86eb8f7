"""Pairs of (query function, plain-SQL statement of its result) found beside each other in the library.

A module function ``name(spark, source_dir)`` is paired with the module's
``NAME_SQL`` constant when one exists.
"""

from __future__ import annotations

import inspect

from strata.plans import analysis, gold, jobs, profiles, reports

MODULES = (gold, profiles, reports, analysis,)
WRITING_MODULES = (jobs,)


def pairs(modules) -> list[tuple[str, object, str]]:
    out = []
    for mod in modules:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                out.append((name, fn, sql))
    return out
