"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file is one query over views named after the stored
tables (``order_feed``, ``bronze_snapshot``, ...), written independently of
the Spark code with the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
