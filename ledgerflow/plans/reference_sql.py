"""DuckDB statements that state what some named queries return, used as independent checks.

Each ``sql/<query>.sql`` file holds one query over the raw tables (registered as
views under their table names). A first line ``-- uses: a, b`` prepends the
shared common table expressions of ``sql/a.sql`` and ``sql/b.sql``, which
re-state the parsing rules (line rules, CSV rules, register, word tokens) in
DuckDB's own functions, written apart from the Spark expressions they check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("line_records", "csv_records", "register_rows", "feed_tokens")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    body = _strip_comments(text)
    if not uses:
        return body
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{u}.sql").read_text()) for u in uses)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def load_reference_sql() -> dict[str, str]:
    """Every query that has a reference statement, by query name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
    return {name: reference_sql(name) for name in names}
