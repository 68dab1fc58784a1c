"""DuckDB reference queries for the evaluation jobs."""

_LABELLED_PREDICTIONS_CTE = """
    WITH best AS (
        SELECT * FROM past_predictions WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY model_name, passengerid ORDER BY probability DESC, predicted_value) = 1),
    pairs AS (
        SELECT *, predicted_value = survived AS correct
        FROM best JOIN passengers USING (passengerid) WHERE survived IS NOT NULL)"""

LEDGER_ENTRIES = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, algorithm AS algo_name, count(correct) AS n_cases,
           count(*) FILTER (correct) AS n_correct, avg(correct::INTEGER) AS accuracy
    FROM model_catalog LEFT JOIN pairs USING (model_name)
    WHERE model_name IN (SELECT model_name FROM past_predictions) GROUP BY 1, 2"""

CONFUSION_MATRICES = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, survived AS actual_target_value, predicted_value AS predicted_target_value,
           count(*) AS n_cases
    FROM pairs GROUP BY 1, 2, 3"""

CONFUSION_REPORTS = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, actual, nullif(count(*) FILTER (predicted_value = 0), 0) AS pred_0,
           nullif(count(*) FILTER (predicted_value = 1), 0) AS pred_1, count(*) AS total
    FROM (SELECT *, unnest([survived::VARCHAR, 'TOTAL']) AS actual FROM pairs) GROUP BY 1, 2"""

LEADERBOARD = f"""{_LABELLED_PREDICTIONS_CTE},
    models AS (
        SELECT model_name, count(*) AS n, count(*) FILTER (correct) AS hits, max(alike) AS majority
        FROM (SELECT *, count(*) OVER (PARTITION BY model_name, survived) AS alike FROM pairs)
        GROUP BY 1)
    SELECT model_name, algorithm AS algo_name, (20000 * hits + n) // (2 * n) / 10000 AS accuracy,
           (20000 * majority + n) // (2 * n) / 10000 AS majority_share,
           hits > majority AS beats_majority,
           row_number() OVER (ORDER BY hits / n DESC, model_name)::INTEGER AS place
    FROM models LEFT JOIN model_catalog USING (model_name)"""

SEGMENT_ACCURACY = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, pclass, sex, count(*) AS n_cases, count(*) FILTER (correct) AS n_correct,
           avg(correct::INTEGER) AS accuracy
    FROM pairs GROUP BY 1, 2, 3"""

PRECISION_AND_RECALL = f"""{_LABELLED_PREDICTIONS_CTE},
    classes AS (
        SELECT DISTINCT model_name, unnest([survived, predicted_value]) AS class_value FROM pairs)
    SELECT model_name, class_value, count(*) FILTER (survived = class_value) AS n_actual,
           count(*) FILTER (predicted_value = class_value) AS n_predicted,
           count(*) FILTER (correct AND survived = class_value) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS class_precision,
           n_correct / nullif(n_actual, 0) AS class_recall
    FROM classes JOIN pairs USING (model_name) GROUP BY 1, 2"""

MODEL_AGREEMENT = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
           count(*) FILTER (a.predicted_value = b.predicted_value) AS n_agree,
           count(*) FILTER (a.correct AND b.predicted_value <> a.survived) AS only_a_correct,
           count(*) FILTER (NOT a.correct AND b.predicted_value = a.survived) AS only_b_correct
    FROM pairs a JOIN best b ON a.passengerid = b.passengerid AND a.model_name < b.model_name
    GROUP BY 1, 2"""

CALIBRATION = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, least(greatest(floor(10 * probability), 0), 9)::INTEGER AS band,
           count(*) AS n_cases, avg(probability) AS mean_probability,
           avg(correct::INTEGER) AS accuracy, mean_probability - accuracy AS gap
    FROM pairs GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"""{_LABELLED_PREDICTIONS_CTE}
    SELECT model_name, threshold_pct, count(*) FILTER (kept) AS n_kept,
           count(*) FILTER (NOT kept) AS n_unscored,
           count(*) FILTER (kept AND correct) AS n_correct,
           avg(correct::INTEGER) FILTER (kept) AS accuracy
    FROM (SELECT *, probability > threshold_pct / 100 AS kept
          FROM (SELECT *, unnest([50, 60, 70, 80, 90]) AS threshold_pct FROM pairs))
    GROUP BY 1, 2"""

ROC_CURVES = f"""{_LABELLED_PREDICTIONS_CTE},
    points AS (
        SELECT model_name,
               round(CASE predicted_value WHEN 1 THEN probability ELSE 1 - probability END, 9)
                   AS score,
               count(*) FILTER (survived = 1) AS ones, count(*) FILTER (survived = 0) AS zeros
        FROM pairs WHERE survived IN (0, 1) GROUP BY 1, 2),
    curve AS (
        SELECT *, row_number() OVER falling AS point_no,
               (sum(ones) OVER falling)::BIGINT AS true_positives,
               (sum(zeros) OVER falling)::BIGINT AS false_positives
        FROM points WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC))
    SELECT model_name, point_no, score, true_positives, false_positives,
           sum(zeros * (true_positives - ones / 2)) OVER model
               / nullif(sum(ones) OVER model * sum(zeros) OVER model, 0) AS auc
    FROM curve WINDOW model AS (PARTITION BY model_name)"""
