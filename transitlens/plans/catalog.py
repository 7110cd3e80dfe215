"""The DuckDB SQL kept beside the reports.

Each ``<name>.sql`` file in this package states, independently of the Spark
code, what the report ``name`` returns, written against the source tables as
views of the same names. The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def report_sql_names() -> list[str]:
    folder = resources.files("transitlens.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def report_sql(name: str) -> str:
    return (resources.files("transitlens.plans") / f"{name}.sql").read_text()
