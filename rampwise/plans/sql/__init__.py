"""DuckDB SQL reference implementations of the queries, over views named after the tables.

The statements favor simple constructs (whole-day windows, self joins, recursion) over scalable
ones, which makes them an independent check. A SQL file can reference any other by name as a table.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_TIME = (
    r"CASE WHEN regexp_full_match({0}, ' *\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d"
    r"(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]\d\d:\d\d)?)? *') AND NOT starts_with(trim({0}), '0000') "
    r"THEN try_cast(regexp_replace(trim({0}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"
)
_NUMBER = (
    r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
    r"AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
)
_STRIPPED = r"regexp_replace({0}, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')"

# Single-column macros used by the SQL files, expanded inline when a statement is built.
_MACROS = {
    "as_time": _TIME,
    "as_date": f"CAST({_TIME} AS DATE)",
    "as_number_or_null": _NUMBER,
    "as_number": f"coalesce({_NUMBER}, 0)",
    "as_stripped": _STRIPPED,
    "as_flag": f"if(upper({_STRIPPED}) IN ('Y', 'YES', 'T', 'TRUE', '1'), 1e0, 0e0)",
    "as_flight_number": r"regexp_replace({0}, '^0*(\d+)(\.0+)?$', '\1')",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_NAME = re.compile(r"\b(?<!DISTINCT )(?:FROM|JOIN) (\w+)")


def build_statement(name: str, *extra_dirs: Traversable) -> str:
    """Build the named query as a single SQL statement, with its dependencies as CTEs."""
    sql_files = {
        file.name.removesuffix(".sql"): file
        for directory in (files(__name__), *extra_dirs)
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(re.sub(r"--.*", "", sql)):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _MACRO_CALL.sub(
            lambda match: _MACROS[match[1]].format(match[2]), sql
        )

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()
