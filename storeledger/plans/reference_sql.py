"""Reference SQL of the queries whose result plain SQL states exactly.

Each ``sql/<query>.sql`` file is the final SELECT of one query; it runs after
the shared ``sql/retail_model.sql`` prefix, which restates the deduplication,
the loaders' acceptance rules and the order_details view in SQL over the raw
tables (registered as views under their own names). The statements are
written for DuckDB and serve as independent oracles in tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PREFIX = "retail_model"


def model_sql() -> str:
    """The WITH clause defining the model's tables, to put before a SELECT."""
    return (_SQL_DIR / f"{_PREFIX}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full statement for query ``name``: model prefix plus its SELECT."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    return f"{model_sql()}\n{body}"


def reference_queries() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _PREFIX)
