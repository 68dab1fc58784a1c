"""DuckDB reference queries for the data splitting and preprocessing jobs."""

from casewright.plans.exploration_sql import OUTCOME_COUNTS_WITH_ZEROS
from casewright.plans.passengers_sql import (
    BUCKET,
    BUILD_ROWS,
    NUMERIC_PREDICTORS,
    TEXT_PREDICTORS,
    binned,
    filled,
    mean,
    text_statistics,
    union_all,
)

_PREDICTORS = "pclass sex age sibsp parch fare embarked".split()
_BASES = {"build": BUILD_ROWS, "full": "passengers"}
_SPLIT_PREDICATES = {
    "build": f"{BUCKET} <= 60",
    "holdout": f"{BUCKET} > 60",
    "neither": "passengerid IS NULL",
    "full": "true",
}


def _select_new_cases(columns: list[str]) -> str:
    return f"SELECT passengerid, {', '.join(columns)} FROM new_passengers"


def _categories(column: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), [])
                FROM passengers WHERE {column} IS NOT NULL)"""


def _category_index(column: str) -> str:
    categories = _categories(column)
    return f"coalesce(list_position({categories}, {filled(column)}) - 1, len({categories}))::INTEGER"


def _one_hot(column: str) -> str:
    size = f"len({_categories(column)})"
    return f"left(repeat('0', {_category_index(column)}) || '1' || repeat('0', {size}), {size})"


def _z_score(column: str) -> str:
    stddev = f"""(SELECT CASE WHEN min({column}) < max({column}) THEN stddev_samp({filled(column)}) END
                  FROM passengers)"""
    return f"coalesce(({column} - {mean(column)}) / {stddev}, 0)"


SPLIT_CASES = f"""
    SELECT passengerid, survived, {", ".join(_PREDICTORS)}, {BUCKET} AS bucket,
           CASE WHEN bucket <= 60 THEN 'build' ELSE 'holdout' END AS split_name
    FROM passengers WHERE passengerid IS NOT NULL"""

SPLIT_BALANCE = union_all(
    f"""SELECT '{name}' AS split_name, count(*) AS n_rows, count(DISTINCT passengerid) AS n_ids,
               {OUTCOME_COUNTS_WITH_ZEROS}, avg(survived) FILTER (survived IN (0, 1)) AS share_1,
               avg(age) AS mean_age, avg(fare) AS mean_fare
        FROM passengers WHERE {condition}"""
    for name, condition in _SPLIT_PREDICATES.items()
)

NUMERIC_FILL_VALUES = union_all(
    f"SELECT '{basis}' AS basis, '{name}' AS column_name, {mean(name, relation)} AS fill_value"
    for basis, relation in _BASES.items()
    for name in NUMERIC_PREDICTORS
)

TEXT_FILL_VALUES = union_all(
    f"""SELECT '{basis}' AS basis, column_name, top AS fill_value, freq
        FROM ({text_statistics(name, relation)})"""
    for basis, relation in _BASES.items()
    for name in TEXT_PREDICTORS
)

IMPUTED_NEW_CASES = _select_new_cases(
    [f"{filled(name, BUILD_ROWS)} AS {name}" for name in _PREDICTORS]
)

INDEXED_NEW_CASES = _select_new_cases(
    [f"{_category_index(name)} AS {name}_index" for name in TEXT_PREDICTORS]
)

SCALED_NEW_CASES = _select_new_cases(
    [f"{_z_score(name)} AS {name}_z" for name in NUMERIC_PREDICTORS]
    + [f"{_one_hot(name)} AS {name}_onehot" for name in TEXT_PREDICTORS]
)

BINNED_NEW_CASES = _select_new_cases(
    [f"{binned(name)} AS {name}_bin" for name in NUMERIC_PREDICTORS]
)
