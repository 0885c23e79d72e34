"""DuckDB SQL stating what a query returns, one file per query, over the raw
tables registered as views under their names. Used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
