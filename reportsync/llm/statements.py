"""Reference DuckDB SQL for the corpus queries that SQL can express, used to validate their results independently."""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Return the SQL equivalent of the named query function. The SQL expects views named after the input tables."""
    return (files("reportsync.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
