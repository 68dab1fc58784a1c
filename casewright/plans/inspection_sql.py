"""DuckDB reference query for naive Bayes. The other models have no unique expected result."""

from casewright.plans.passengers_sql import (
    NUMERIC_PREDICTORS,
    TEXT_PREDICTORS,
    binned,
    filled,
)

# Each predictor after preprocessing, as the string value passed to the model.
BAYES_VALUES = {name: f"({binned(name)})::VARCHAR" for name in NUMERIC_PREDICTORS} | {
    name: filled(name) for name in TEXT_PREDICTORS
}
BAYES_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in BAYES_VALUES.items())

BAYES_LIKELIHOODS = f"""
    WITH training AS MATERIALIZED (
        SELECT survived, {BAYES_COLUMNS} FROM passengers WHERE survived IN (0, 1)),
    cells AS (
        UNPIVOT training ON COLUMNS(* EXCLUDE survived) INTO NAME predictor VALUE predictor_value),
    counts AS (
        SELECT predictor, predictor_value, class_value,
               count(*) FILTER (survived = class_value) AS n_rows,
               (SELECT count(*) FROM training WHERE survived = class_value) AS n_class
        FROM (SELECT *, unnest([0, 1]) AS class_value FROM cells) GROUP BY 1, 2, 3)
    SELECT *, (n_rows + 1) / (n_class + count(*) OVER (PARTITION BY predictor, class_value))
                  AS likelihood
    FROM counts"""
