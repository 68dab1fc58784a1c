"""DuckDB reference queries for the scoring jobs with deterministic results."""

from casewright.plans.inspection_sql import (
    BAYES_COLUMNS,
    BAYES_LIKELIHOODS,
    BAYES_VALUES,
)


def _unnormalized_posterior(label: int) -> str:
    likelihoods = [
        f"""coalesce((SELECT likelihood FROM model WHERE class_value = {label}
                      AND predictor = '{name}' AND predictor_value = cases.{name}), 1)"""
        for name in BAYES_VALUES
    ]
    return " * ".join(
        [f"(SELECT count(*) FROM passengers WHERE survived = {label})", *likelihoods]
    )


BAYES_PROBABILITIES = f"""
    WITH model AS MATERIALIZED ({BAYES_LIKELIHOODS}),
    cases AS MATERIALIZED (SELECT passengerid, {BAYES_COLUMNS} FROM new_passengers)
    SELECT passengerid, weight_1 / nullif(weight_0 + weight_1, 0) AS probability_1
    FROM (SELECT passengerid, {_unnormalized_posterior(0)} AS weight_0, {_unnormalized_posterior(1)} AS weight_1 FROM cases)"""

TOP_PREDICTIONS = """
    SELECT passengerid, prediction AS predicted_value, probability
    FROM past_scores WHERE COLUMNS(* EXCLUDE cost) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passengerid ORDER BY probability DESC, prediction) = 1"""

PREDICTIONS_ABOVE_THRESHOLD = """
    SELECT passengerid, prediction AS survived FROM past_scores WHERE probability > 0.5"""

UNSCORED_CASES = f"""
    SELECT passengerid FROM new_passengers ANTI JOIN ({PREDICTIONS_ABOVE_THRESHOLD}) USING (passengerid)"""

INVALID_SCORES = """
    WITH scored AS (
        SELECT passengerid, count(*) AS n, list_sort(list(coalesce(prediction, -1))) AS classes,
               bool_and(coalesce(probability BETWEEN 0 AND 1, false)) AS in_range,
               sum(probability) AS total
        FROM past_scores GROUP BY 1)
    SELECT passengerid,
           CASE WHEN n IS NULL THEN 'no_scores'
                WHEN known IS NULL THEN 'unknown_case'
                WHEN classes <> [0, 1] THEN 'bad_classes'
                WHEN NOT in_range OR abs(total - 1) > 0.000001 THEN 'bad_probability'
           END AS problem,
           coalesce(n, 0) AS n_scores
    FROM scored
    FULL JOIN (SELECT DISTINCT passengerid, true AS known FROM new_passengers) USING (passengerid)
    WHERE passengerid IS NOT NULL AND problem IS NOT NULL"""
