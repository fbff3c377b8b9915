"""DuckDB statements of what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job's module is one query over the raw
tables registered as views under their table names. Files may begin with
``-- include: <name>`` lines naming shared CTE files (in ``sql/common``),
which are placed in front, in order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def _expand(text: str) -> str:
    includes, body = [], []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            includes.extend(n.strip() for n in line.split(":", 1)[1].split(",") if n.strip())
        else:
            body.append(line)
    ctes = [(SQL_DIR / "common" / f"{name}.sql").read_text().strip().rstrip(",") for name in includes]
    main = "\n".join(body).strip()
    if not ctes:
        return main
    # A statement may add CTEs of its own by starting with ", name AS (...)".
    return "WITH " + ",\n".join(ctes) + "\n" + main


def duckdb_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    if not SQL_DIR.exists():
        return {}
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
