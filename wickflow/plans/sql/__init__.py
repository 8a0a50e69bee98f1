"""The queries once more, as plain DuckDB SQL that pays no heed to scale. The tests compare the two.

Each file is named for what it computes. A first line ``-- uses: a, b`` makes other files available
to it as tables.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """The names of all statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """A self-contained statement over the input tables."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = (_SQL_DIR / f"{part}.sql").read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            header, text = text.split("\n", 1)
            for used in header.removeprefix(_USES_DIRECTIVE).split(","):
                include(used.strip())
        parts.setdefault(part, text)

    include(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
