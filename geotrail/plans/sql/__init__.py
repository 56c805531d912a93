"""Reference SQL for the exactly-defined queries, one file per query.

Each ``<query>.sql`` states by brute force (no grid, no pruning) what the
query of the same name returns, over views named after the tables
(``fixes``, ``pois``, ``fix_files``, ``mbr_lines``, ``dump_lines``). The
dialect is DuckDB's; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
