"""Reference SQL that states, in plain windowed SQL over the raw tables, what several queries return.

The statements use DuckDB's dialect with the raw tables registered as views under their own
names. They are kept beside the Spark code so the tests can compare the two; shared CTEs live in
files starting with an underscore and are spliced in by name.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")


@cache
def _fragment(name: str) -> str:
    return (_DIR / f"_{name}_prefix.sql").read_text().strip()


def _expand(text: str) -> str:
    runs = _fragment("runs")
    runs_until = runs.replace(
        "WHERE delivery_area_id IS NOT NULL",
        "WHERE event_started_timestamp <= TIMESTAMP '2025-05-15 12:00:00' AND delivery_area_id IS NOT NULL",
        1,
    )
    reductions = _fragment("reductions").replace("{runs}", runs)
    mart = _fragment("mart").replace("{reductions}", reductions)
    text = text.replace("{runs_until}", runs_until)
    return text.replace("{mart}", mart).replace("{reductions}", reductions).replace("{runs}", runs)


def reference_sql(name: str) -> str:
    return _expand((_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
