"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

Each statement reads the input tables through views of the same name. Queries that involve GBK decoding,
decryption, approximation or machine learning have no SQL equivalent.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("reportsync.queries") / "sql"
_SHARED_VIEWS = "typed_inputs"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(
        {path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir()}
        - {_SHARED_VIEWS}
    )


def get_query_sql(query_name: str) -> str:
    """Return a self-contained SQL statement equivalent to the named query."""
    return f"WITH\n{_read_sql(_SHARED_VIEWS)}SELECT * FROM (\n{_read_sql(query_name)})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
