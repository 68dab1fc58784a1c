"""DuckDB reference queries for the training jobs with deterministic results."""

SETTINGS_VALIDATION_RESULTS = """
    WITH entries AS (
        SELECT DISTINCT settings_name, setting_name AS name, setting_value AS value,
               CASE WHEN value SIMILAR TO '[0-9]+' THEN try_cast(value AS INTEGER) END AS number
        FROM model_settings),
    checked AS (
        SELECT *, CASE name
            WHEN 'ALGO_NAME' THEN value IN (
                'ALGO_DECISION_TREE', 'ALGO_RANDOM_FOREST', 'ALGO_GENERALIZED_LINEAR_MODEL',
                'ALGO_NAIVE_BAYES', 'ALGO_SUPPORT_VECTOR_MACHINES') IS TRUE
            WHEN 'PREP_AUTO' THEN value IN ('ON', 'OFF') IS TRUE
            WHEN 'TREE_IMPURITY_METRIC'
                THEN value IN ('TREE_IMPURITY_ENTROPY', 'TREE_IMPURITY_GINI') IS TRUE
            WHEN 'TREE_TERM_MAX_DEPTH' THEN (number BETWEEN 1 AND 20) IS TRUE
            WHEN 'RFOR_NUM_TREES' THEN (number BETWEEN 1 AND 1000) IS TRUE END AS allowed
        FROM entries),
    verdicts AS (
        SELECT settings_name,
               CASE WHEN bool_or(allowed IS NULL) THEN 'unknown_setting'
                    WHEN NOT bool_and(allowed) THEN 'bad_value'
                    WHEN count(*) > count(DISTINCT name) THEN 'conflict'
                    WHEN NOT bool_or(name = 'ALGO_NAME') THEN 'no_algorithm'
                    ELSE 'ok' END AS verdict
        FROM checked GROUP BY 1)
    SELECT v.settings_name, verdict, max(value) FILTER (name = 'ALGO_NAME') AS algo_name,
           max(value) FILTER (name = 'PREP_AUTO') AS prep_auto,
           max(value) FILTER (name = 'TREE_IMPURITY_METRIC') AS impurity,
           max(number) FILTER (name = 'TREE_TERM_MAX_DEPTH') AS max_depth,
           max(number) FILTER (name = 'RFOR_NUM_TREES') AS n_trees
    FROM verdicts v LEFT JOIN entries e ON v.settings_name = e.settings_name AND verdict = 'ok'
    GROUP BY 1, 2"""

MAINTAINED_CATALOG = """
    SELECT model_name, algorithm, NULL::BIGINT AS n_trained FROM model_catalog
    WHERE model_name NOT IN ('DT_MODEL', 'QUAY_TREE_B', 'QUAY_BAYES_B', 'NO_SUCH_MODEL')
    UNION ALL
    SELECT *, (SELECT count(*) FROM passengers WHERE survived IN (0, 1))
    FROM (VALUES ('DT_MODEL', 'DECISION_TREE'), ('QUAY_TREE_B', 'NAIVE_BAYES'))"""
