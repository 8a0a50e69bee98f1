"""Reference DuckDB SQL for the parts of the corpus queries that have exact results. Not designed to scale."""

from pathlib import Path


def load_statement(name: str) -> str:
    """Read the SQL statement from ``<name>.sql`` in this package."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
