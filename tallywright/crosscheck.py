"""A second, independent statement of the queries in DuckDB SQL, against which the tests compare them.

Each ``sql/<name>.sql`` beside a query's code is one SELECT over the raw tables and over other such files, by
name. It favours the obvious formulation (all pairs, whole-table windows) over one that scales. A file named
``<query>_figures.sql`` states only the columns of its query that are not free wording or estimates.

``@money(column)`` and the like stand for the expressions below. ``FROM name[table := other]`` is the file ``name``
evaluated with other rows in place of a raw table.
"""

import re
from pathlib import Path

_YEAR_PATTERN = r"([1-9]\d\d\d|\d[1-9]\d\d|\d\d[1-9]\d|\d\d\d[1-9])"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"


def _if_matches(pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match(@trim(§), '{pattern}') THEN {value} END"


_SQL_MACROS = {
    "trim": "trim(§, ' ')",
    "upper": "upper(@trim(§))",
    "lower": "lower(@trim(§))",
    "sku": "lpad(@trim(§), 8, '0')",
    "key": "upper(regexp_replace(§, '[^A-Za-z0-9]', '', 'g'))",
    "flag": "(@lower(§) IN ('true', 't', '1'))",
    "int": _if_matches(r"[+-]?\d+", "try_cast(§ AS INTEGER)"),
    "money": _if_matches(_NUMBER_PATTERN, "try_cast(§ AS DECIMAL(12, 2))"),
    "currency": "@money(translate(§, '$,', ''))",
    "rate": _if_matches(_NUMBER_PATTERN, "try_cast(§ AS DECIMAL(9, 6))"),
    "fraction": _if_matches(_NUMBER_PATTERN, "try_cast(§ AS DECIMAL(5, 3))"),
    "date": _if_matches(_DATE_PATTERN, "try_strptime(@trim(§), '%Y-%m-%d')::DATE"),
    "compact_date": _if_matches(
        rf"{_YEAR_PATTERN}\d\d\d\d", "try_strptime(@trim(§), '%Y%m%d')::DATE"
    ),
    "us_date": _if_matches(
        rf"\d\d?/\d\d?/{_YEAR_PATTERN}", "try_strptime(@trim(§), '%m/%d/%Y')::DATE"
    ),
    "time": _if_matches(
        rf"{_DATE_PATTERN}T([01]\d|2[0-3]):\d\d:[0-5]\d",
        "try_strptime(@trim(§), '%Y-%m-%dT%H:%M:%S')",
    ),
    "us_time": _if_matches(
        rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d [AP]M",
        "try_strptime(@trim(§), '%m/%d/%Y %I:%M %p')",
    ),
    "monday": "(§ - (isodow(§) - 1)::INTEGER)",
    "sunday": "(§ - dayofweek(§)::INTEGER)",
    "total": "round(§, 2)::DECIMAL(18, 2)",
    # DuckDB divides in floating point; cutting the noise first lets an exact half be rounded as one.
    "exact": "(§)::DECIMAL(30, 12)",
}

_MACRO_PATTERN = re.compile(r"@(\w+)\(")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w++)(?!\[)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"(\w+)\[(\w+ := .*?)\]")


def load_sql_queries(*more_folders: Path) -> dict[str, str]:
    """The SELECT of every SQL file of this package, and of any further folders, by name."""
    files = [
        file
        for folder in (Path(__file__).parent, *more_folders)
        for file in sorted(folder.rglob("*.sql"))
    ]
    return {
        file.stem: _expand_macros(file.read_text(encoding="utf-8")) for file in files
    }


def statements(*more_folders: Path) -> dict[str, str]:
    """Each of :func:`read_selects` together with the others that it needs, so that it reads only raw tables."""
    selects = load_sql_queries(*more_folders)

    def needs(name: str) -> list[str]:
        direct = dict.fromkeys(
            table
            for table in _TABLE_REF_PATTERN.findall(selects[name])
            if table in selects
        )
        return list(
            dict.fromkeys(
                [*(needed for table in direct for needed in needs(table)), name]
            )
        )

    def statement(name: str, replacements: str = "") -> str:
        steps = [
            f"{table} AS (FROM {other})"
            for table, other in re.findall(r"(\w+) := (\w+)", replacements)
        ]
        for step in needs(name):
            select = _TABLE_OVERRIDE_PATTERN.sub(
                lambda use: f"({statement(*use.groups())})", selects[step]
            )
            steps.append(f"{step} AS MATERIALIZED (\n{select})")
        return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"

    return {name: statement(name) for name in selects}


def _expand_macros(sql: str) -> str:
    while use := _MACRO_PATTERN.search(sql):
        end, depth = use.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        sql = (
            sql[: use.start()]
            + _SQL_MACROS[use[1]].replace("§", sql[use.end() : end - 1])
            + sql[end:]
        )
    return sql
