"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements are in a ``sql`` directory next to each query's code. They are not written to scale; they document
the results and give the tests an independent calculation. A statement can select from another by name, or from
a rule with ``rule(table)``, which substitutes that table for ``input_rows`` in the rule.
"""

import re
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?")


def list_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Return the statement ``name`` as an executable query, with its dependencies included as CTEs."""
    files, ctes = list_sql_files(), {}

    def add_cte(statement_name: str, input_table: str | None = None) -> str:
        alias = f"{statement_name}_of_{input_table}" if input_table else statement_name
        if alias not in ctes:
            sql = (
                files[statement_name]
                .read_text(encoding="utf-8")
                .replace("input_rows", input_table or "input_rows")
            )
            ctes[alias] = _TABLE_REFERENCE.sub(resolve_reference, sql)
        return alias

    def resolve_reference(match: re.Match) -> str:
        keyword, table_name, input_table = match.groups()
        return (
            f"{keyword} {add_cte(table_name, input_table)}"
            if table_name in files
            else match.group()
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
