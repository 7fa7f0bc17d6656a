"""Independent DuckDB SQL reference implementations of the trial log queries."""

# One row per run and label, aggregated directly from the trial log.
_CLASSES = """
counted AS (SELECT DISTINCT * FROM wine_trial_log WHERE actual IS NOT NULL AND predicted IS NOT NULL),
grades AS (SELECT list(actual) AS labels FROM (SELECT actual FROM counted UNION SELECT predicted FROM counted)),
classes AS (
    SELECT family, candidate_no, fold_no, label,
           count(*) FILTER (actual = label AND predicted = label) AS tp,
           count(*) FILTER (actual <> label AND predicted = label) AS fp,
           count(*) FILTER (actual = label AND predicted <> label) AS fn,
           count(*) FILTER (actual <> label AND predicted <> label) AS tn,
           tp + fn AS support, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest((SELECT labels FROM grades)) AS label FROM counted)
    GROUP BY family, candidate_no, fold_no, label)"""

_RUNS = f"""{_CLASSES},
runs AS (
    SELECT family, candidate_no, fold_no, sum(support)::BIGINT AS n_rows, sum(tp) / sum(support) AS accuracy,
           avg(recall) AS sensitivity_macro, avg(specificity) AS specificity_macro,
           avg(f1) FILTER (tp + fp + fn > 0) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
    FROM classes GROUP BY ALL),
candidates AS (
    SELECT family, candidate_no, count(*)::INTEGER AS folds, sum(n_rows)::BIGINT AS n_rows,
           avg(f1_weighted) AS mean_f1_weighted
    FROM runs WHERE fold_no > 0 GROUP BY family, candidate_no),
board AS (
    SELECT *, row_number() OVER (
        ORDER BY round(f1_weighted, 9) DESC, round(accuracy, 9) DESC, round(f1_macro, 9) DESC, first_trial
    )::INTEGER AS rank
    FROM runs JOIN (SELECT family, min(trial_id) AS first_trial FROM wine_trial_log GROUP BY family) USING (family)
    WHERE fold_no = 0)"""

CONFUSION_MATRIX = f"""
WITH {_CLASSES},
cells AS (
    SELECT family, candidate_no, fold_no, label AS actual, unnest((SELECT labels FROM grades)) AS predicted
    FROM classes)
SELECT family, candidate_no, fold_no, actual, predicted, count(trial_id) AS n
FROM cells LEFT JOIN counted USING (family, candidate_no, fold_no, actual, predicted)
GROUP BY ALL"""

ONE_VS_REST_METRICS = f"""
WITH {_CLASSES}
SELECT family, candidate_no, fold_no, label, support, tp AS hits, recall AS sensitivity, specificity FROM classes"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASSES}
SELECT family, candidate_no, fold_no, label::VARCHAR AS entry, "precision", recall, f1, support FROM classes
UNION ALL
SELECT family, candidate_no, fold_no, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT family, candidate_no, fold_no, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT family, candidate_no, fold_no, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL"""

EVALUATION_SUMMARY = f"WITH {_RUNS} SELECT * FROM runs"

CV_CANDIDATE_RANKING = f"""
WITH {_RUNS}
SELECT *,
       row_number() OVER (PARTITION BY family ORDER BY round(mean_f1_weighted, 9) DESC, candidate_no)::INTEGER AS rank
FROM candidates"""

MODEL_LEADERBOARD = f"""
WITH {_RUNS}
SELECT family, rank, (SELECT max(mean_f1_weighted) FROM candidates WHERE family = board.family) AS f1_weighted_cv,
       accuracy, f1_weighted, f1_macro
FROM board"""

BEST_MODEL_CLASS_ACCURACY = f"""
WITH {_RUNS}
SELECT label, family, support, tp AS hits, recall AS class_accuracy
FROM classes
WHERE fold_no = 0 AND family = (SELECT family FROM board WHERE rank = 1)"""
