"""Reference SQL kept beside the operators, as an independent statement of their results.

Each `<query>.sql` file in `spendlens/operators/` is DuckDB SQL over views
named after the input tables. Tests run it against the same tables and
compare with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
