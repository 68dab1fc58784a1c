"""DuckDB reference queries for the exploration jobs."""

from casewright.plans.passengers_sql import (
    LABELLED_COLUMNS,
    filled,
    mean,
    mode,
    union_all,
)

OUTCOME_COUNTS_NULL_IF_ZERO = """
    nullif(count(*) FILTER (survived = 0), 0) AS survived_0,
    nullif(count(*) FILTER (survived = 1), 0) AS survived_1"""
OUTCOME_COUNTS_WITH_ZEROS = """
    count(*) FILTER (survived = 0) AS survived_0, count(*) FILTER (survived = 1) AS survived_1"""

IMPUTED_PASSENGERS = f"""
    SELECT * EXCLUDE (cabin) REPLACE ({filled("age")} AS age, {filled("embarked")} AS embarked)
    FROM passengers"""

OLD_AND_NEW_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, passengerid,
               raw.{name} AS old_{suffix}, clean.{name} AS new_{suffix}
        FROM passengers raw JOIN ({IMPUTED_PASSENGERS}) clean USING (passengerid)
        WHERE passengerid IN (SELECT passengerid FROM passengers WHERE {name} IS NULL)"""
    for name, suffix in (("age", "number"), ("embarked", "text"))
)

IMPUTED_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, passengerid, {fill_fn(name)} AS new_{suffix}
        FROM passengers WHERE {name} IS NULL"""
    for name, suffix, fill_fn in (("age", "number", mean), ("embarked", "text", mode))
)

EXPLORATION_VIEW = f"""
    SELECT passengerid, survived, pclass, sex,
           CASE WHEN age >= 70 THEN '70plus' WHEN age < 70 THEN decade || '-' || (decade + 9) END
               AS age_bin,
           sibsp, parch, fare, embarked
    FROM (SELECT *, 10 * floor(least(greatest(age, 0), 70) / 10)::INTEGER AS decade
          FROM ({IMPUTED_PASSENGERS}))"""

OUTCOMES_BY_AGE_BAND = f"SELECT age_bin, {OUTCOME_COUNTS_NULL_IF_ZERO} FROM ({EXPLORATION_VIEW}) GROUP BY 1"

OUTCOMES_BY_FEATURE = union_all(
    f"""SELECT '{name}' AS feature, {name}::VARCHAR AS feature_value, {OUTCOME_COUNTS_NULL_IF_ZERO}
        FROM (SELECT *, concat(pclass, ',', sex) AS cls_sex FROM ({EXPLORATION_VIEW})) GROUP BY 2"""
    for name in ("pclass", "sex", "cls_sex", "sibsp", "parch", "embarked", "age_bin")
)

_SURVIVAL_RATE = "avg(survived) FILTER (survived IN (0, 1)) AS share_1"

OUTCOMES_BY_FARE_QUARTILE = f"""
    SELECT CASE WHEN fare <= q[1] THEN 1 WHEN fare <= q[2] THEN 2 WHEN fare <= q[3] THEN 3
                WHEN fare > q[3] THEN 4 END AS band,
           min(fare) AS min_value, max(fare) AS max_value, {OUTCOME_COUNTS_WITH_ZEROS}, {_SURVIVAL_RATE}
    FROM (SELECT *, (SELECT quantile_cont(fare, [0.25, 0.5, 0.75]) FROM passengers) AS q
          FROM passengers)
    GROUP BY 1"""

OUTCOMES_BY_MISSING_VALUE = union_all(
    f"""SELECT '{name}' AS feature, if({name} IS NULL, 'missing', 'present') AS feature_value,
               {OUTCOME_COUNTS_NULL_IF_ZERO}, {_SURVIVAL_RATE}
        FROM passengers GROUP BY 2"""
    for name in LABELLED_COLUMNS[2:]
)

OUTCOMES_BY_TICKET = f"""
    SELECT ticket, {OUTCOME_COUNTS_WITH_ZEROS}, count(*) AS n_rows FROM passengers GROUP BY 1"""

OUTCOME_RATES = f"""
    SELECT CASE grouping(pclass, sex) WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'total' END
               AS row_kind,
           pclass, sex, {OUTCOME_COUNTS_WITH_ZEROS}, avg(survived) AS share_1
    FROM passengers WHERE survived IN (0, 1) GROUP BY ROLLUP (pclass, sex)"""
