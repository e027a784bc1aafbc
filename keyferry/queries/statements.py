"""The results of the queries, stated independently in plain DuckDB SQL. The tests compare the two.

``sql/<query>.sql`` selects from the input tables and from shared terms in ``sql/terms``. A term whose file
name starts with an underscore is a suffix: ``image_fields`` is ``_fields.sql`` with ``{of}`` set to ``image``.
"""

import re
from pathlib import Path

from keyferry.catalog import VALUE_COLUMNS

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_statement(query: str) -> str:
    """One self-contained statement for a query."""
    return with_ctes((_SQL_FOLDER / f"{query}.sql").read_text())


def with_ctes(select: str) -> str:
    """``select``, preceded by the definitions of the terms that it uses."""
    terms: dict[str, str] = {}
    _collect_ctes(select, terms)
    clauses = [
        f"{name} AS (\n{text})" for name, text in (terms | {"result": select}).items()
    ]
    return "WITH {}\nSELECT * FROM result".format(",\n".join(clauses)).replace(
        "{values}", ", ".join(VALUE_COLUMNS)
    )


def _collect_ctes(select: str, terms: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", select):
        stem, _, suffix = name.rpartition("_")
        for path in (
            _SQL_FOLDER / "terms" / f"{name}.sql",
            _SQL_FOLDER / "terms" / f"_{suffix}.sql",
        ):
            if name not in terms and path.exists():
                text = path.read_text().replace("{of}", stem)
                _collect_ctes(text, terms)
                terms[name] = text
