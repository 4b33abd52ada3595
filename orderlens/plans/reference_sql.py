"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside this module computes what the job of the same
name returns, over the raw tables registered as views under their own names
(ANSI SQL in the DuckDB dialect). The files are the specification the test
suite checks the Spark jobs against. A file may start with ``WITH {fact}``
to reuse the common table expressions that build the order fact, or with
``WITH {fact}, {model}`` to add the scaled features and the splits.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def fact_ctes() -> str:
    return (_HERE / "fact_ctes.sql").read_text()


@cache
def rule_ctes() -> str:
    return (_HERE / "rule_ctes.sql").read_text()


@cache
def segment_ctes() -> str:
    return (_HERE / "segment_ctes.sql").read_text()


@cache
def model_ctes() -> str:
    return (_HERE / "model_ctes.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with the shared expressions filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{rules}", rule_ctes()).replace("{segments}", segment_ctes()).replace("{model}", model_ctes()).replace("{fact}", fact_ctes())


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_ctes"))
