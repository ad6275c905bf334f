"""DuckDB SQL stating what some queries return, over the staged tables as views.

Each ``<query>.sql`` file beside this module is an independent statement of
one query's result, used by the tests to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
