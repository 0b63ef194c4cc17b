"""Unoptimized DuckDB reference queries that the jobs are tested against.

Each `<name>.sql` file is located next to its job and references the input tables by name. It can
also query another SQL file as a table, or inline that file's text with `$<name>`.
"""

import re
from pathlib import Path
from string import Template

from comptoir.functions.text import WHITESPACE

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_statement(name: str) -> str:
    """Build the SQL statement for `name`, including its dependencies as common table expressions."""
    queries: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        sql = SQL_FILES[query_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:from|join|unpivot) (\w+)", sql):
            if table in SQL_FILES and table not in queries:
                load_query(table)
        queries[query_name] = sql

    load_query(name)
    ctes = ",\n".join(
        f"{query_name} as (\n{Template(sql).safe_substitute(queries)})"
        for query_name, sql in queries.items()
    )
    whitespace_sql = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return Template(f"with {ctes}\nselect * from {name}").safe_substitute(
        white_space=whitespace_sql
    )
