"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<name>.sql`` computes the rows of the job of the same name over the
input tables registered as views under their own names. A line holding only
``SQL_<OTHER>`` is replaced by the text of ``sql/<other>.sql``, so a report
built on another can reuse its statement; ``SQL_<OTHER> {a=b, c=d}`` also
renames the words ``a`` and ``c`` in the included text (to read another
table, or to give included names another prefix). Names starting with an
underscore are fragments (lists of named subqueries), not statements. Tests run these statements in
DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()

    def include(match: re.Match) -> str:
        included = reference_sql(match.group(1).lower())
        for pair in filter(None, (match.group(2) or "").split(",")):
            old, new = (part.strip() for part in pair.split("="))
            included = re.sub(rf"\b{re.escape(old)}", new, included) if old.endswith("_") \
                else re.sub(rf"\b{re.escape(old)}\b", new, included)
        return included

    return re.sub(r"^SQL_([A-Z_]+)(?: \{(.*)\})?$", include, text, flags=re.MULTILINE)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
