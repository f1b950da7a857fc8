"""DuckDB SQL stating what some jobs return, over the same tables
registered as views under their names.  Tests compare each job with its
SQL; Spark never runs these files."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
