"""Reference SQL for the warehouse and its reports, as independent checks of the Spark plans.

Each ``<name>.sql`` file beside a job's module states in DuckDB SQL what one job returns over the
staged tables (registered as views named ``loan_records``, ``borrower_records``,
``branch_records``). The shared steps (cleaning, star schema, mart) live in
``warehouse_tables.sql``; a query file that uses them starts with ``-- uses: warehouse_tables``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PACKAGE = HERE.parent
SHARED_STEPS = "warehouse_tables"


def _files() -> dict[str, Path]:
    return {p.stem: p for p in PACKAGE.glob("*/*.sql") if p.stem != SHARED_STEPS}


def available() -> list[str]:
    """Names of the jobs that have reference SQL (``<name>.sql`` beside the job's module)."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for job ``name``, with the shared steps prepended when it uses them."""
    body = _files()[name].read_text()
    if f"-- uses: {SHARED_STEPS}" not in body:
        return body
    steps = (HERE / f"{SHARED_STEPS}.sql").read_text()
    return f"WITH\n{steps}\n{body}"
