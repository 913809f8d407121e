"""DuckDB statements of what some queries return, one ``.sql`` file per query.

They run over the same parquet tables registered as views under their table
names, and serve as independent checks of the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
