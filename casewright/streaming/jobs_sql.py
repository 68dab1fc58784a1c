"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from casewright.plans import evaluation_sql, loading_sql
from casewright.plans.exploration_sql import OUTCOME_COUNTS_NULL_IF_ZERO
from casewright.plans.passengers_sql import NUMERIC_PREDICTORS, union_all

LOADED_LABELLED = loading_sql.LOADED_LABELLED

CONFUSION_MATRICES = evaluation_sql.CONFUSION_MATRICES

DAILY_LOAD_LOG = f"""
    SELECT written_at::DATE AS written_on, count(*) FILTER (line_no = 1) AS n_files,
           {loading_sql.LOAD_COUNTS}
    FROM {loading_sql.parsed_lines("unlabelled")} GROUP BY 1"""

NEW_CASE_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS n_values, count(*) - count(x) AS null_ct,
               avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM new_passengers)"""
    for name in NUMERIC_PREDICTORS
)

OUTCOMES_BY_CLASS_AND_SEX = f"""
    SELECT concat(pclass, ',', sex) AS cls_sex, {OUTCOME_COUNTS_NULL_IF_ZERO} FROM passengers GROUP BY 1"""
