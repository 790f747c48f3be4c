"""Expected-result SQL (DuckDB dialect) stating what some jobs return, kept beside each job's code.

Each ``<job>.sql`` reads the raw tables as views named after them (``country_scores``,
``port_index``, ``trade_flows``, ``waterway_transits``, ``route_legs``) and is used to
test the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "cleaning", _HERE / "analyses"]


def expected_sql(name: str) -> str | None:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None


def expected_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
