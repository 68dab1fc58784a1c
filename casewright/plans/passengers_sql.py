"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries define each job's expected output, favouring clarity over scalability. They
share no logic with the Spark code, so the two implementations can be cross-checked.
"""

from collections.abc import Iterable

# Passenger column types in table order, and the maximum widths of the text columns.
TYPES = {
    "passengerid": "BIGINT",
    "survived": "INTEGER",
    "pclass": "INTEGER",
    "name": "VARCHAR",
    "sex": "VARCHAR",
    "age": "DOUBLE",
    "sibsp": "INTEGER",
    "parch": "INTEGER",
    "ticket": "VARCHAR",
    "fare": "DOUBLE",
    "cabin": "VARCHAR",
    "embarked": "VARCHAR",
}
WIDTHS = {"name": 128, "sex": 8, "ticket": 20, "cabin": 15, "embarked": 3}
LABELLED_COLUMNS = list(TYPES)
UNLABELLED_COLUMNS = [name for name in TYPES if name != "survived"]
NUMERIC_PREDICTORS = ["pclass", "age", "sibsp", "parch", "fare"]
TEXT_PREDICTORS = ["sex", "embarked"]

BUCKET = "(('0x' || md5('0:' || passengerid)[:8])::BIGINT % 100)::INTEGER"
BUILD_ROWS = f"(SELECT * FROM passengers WHERE {BUCKET} <= 60)"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def mean(name: str, table: str = "passengers") -> str:
    return f"(SELECT avg({name}) FROM {table})"


def mode(name: str, table: str = "passengers") -> str:
    return f"""(SELECT {name} FROM {table} WHERE {name} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def filled(name: str, table: str = "passengers") -> str:
    """Build an expression that imputes a predictor's nulls with its mean or mode in ``table``."""
    return f"coalesce({name}, {mode(name, table) if name in WIDTHS else mean(name, table)})"


def binned(name: str) -> str:
    """Build an expression for the equal-width bin (0 to 9) of an imputed numeric predictor."""
    low = f"(SELECT min({name}) FROM passengers)"
    high = f"(SELECT max({name}) FROM passengers)"
    bin_index = f"floor(10 * ({filled(name)} - {low}) / ({high}::DOUBLE - {low}))"
    return f"""CASE WHEN {low} = {high} THEN 0
                    WHEN {low} < {high} THEN least(greatest({bin_index}, 0), 9)::INTEGER END"""


def numeric_statistics(name: str, table: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""


def text_statistics(name: str, table: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, count({name}) AS n_values,
               count(DISTINCT {name}) AS n_unique, {mode(name, table)} AS top,
               count(*) FILTER ({name} = {mode(name, table)}) AS freq
        FROM {table}"""


def profile(table: str, columns: Iterable[str]) -> str:
    """Build a query combining numeric and text statistics. Unknown columns are treated as text."""
    queries = [
        (
            f"SELECT 'text' AS kind, * FROM ({text_statistics(name, table)})"
            if TYPES.get(name, "VARCHAR") == "VARCHAR"
            else f"SELECT 'numeric' AS kind, * FROM ({numeric_statistics(name, table)})"
        )
        for name in columns
    ]
    return f"SELECT column_name, kind, * EXCLUDE (column_name, kind) FROM ({union_all(queries)})"
