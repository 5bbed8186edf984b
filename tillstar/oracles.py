"""Reference SQL (DuckDB dialect) stating what each query returns.

``tillstar/plans/sql/delivered_sales.sql`` holds the shared steps from the
delivered lines to the sales as a WITH clause; each ``<query>.sql`` beside
a query's code (``plans/sql``, ``streaming/sql``, ``sources/sql``) continues that clause with
the query's own SELECT, or with further common table expressions when it
starts with a comma.  The tables are
expected as views named ``pos_feed``, ``product_master``, ``store_uploads`` and
``loaded_orders``.  Tests run these statements and compare the results with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
STREAM_SQL_DIR = Path(__file__).parent / "streaming" / "sql"
SOURCE_SQL_DIR = Path(__file__).parent / "sources" / "sql"
SHARED_STEPS = "delivered_sales"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_statement(path: Path) -> str:
    """Complete DuckDB statement: the shared WITH clause continued by ``path``."""
    shared = _strip_comments((SQL_DIR / f"{SHARED_STEPS}.sql").read_text()).strip()
    return f"WITH {shared}\n{path.read_text().strip()}"


def _load() -> dict[str, str]:
    paths = [*SQL_DIR.glob("*.sql"), *STREAM_SQL_DIR.glob("*.sql"), *SOURCE_SQL_DIR.glob("*.sql")]
    return {p.stem: oracle_statement(p) for p in sorted(paths) if p.stem != SHARED_STEPS}


ORACLE_SQL: dict[str, str] = _load()
