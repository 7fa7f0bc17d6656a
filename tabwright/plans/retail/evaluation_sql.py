"""Independent DuckDB reference SQL for evaluating the saved retail models."""

from tabwright.plans.retail.inference_sql import OUTCOMES

_ONE_VS_REST_COUNTS = """
count(*) FILTER (actual = label AND predicted = label) AS tp,
count(*) FILTER (actual <> label AND predicted = label) AS fp,
count(*) FILTER (actual = label AND predicted <> label) AS fn,
count(*) FILTER (actual <> label AND predicted <> label) AS tn,
2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

_CLASSES = f"""{OUTCOMES},
labelled AS (SELECT * FROM outcomes WHERE actual IS NOT NULL),
known_labels AS (
    SELECT target, actual AS label FROM labelled UNION SELECT model_name, class_label FROM saved_weights),
classes AS (
    SELECT target, label, {_ONE_VS_REST_COUNTS} FROM labelled JOIN known_labels USING (target) GROUP BY target, label)"""

SAVED_RETAIL_CLASS_RATES = f"""
WITH {_CLASSES}
SELECT target, label, tp + fn AS support, tp AS hits, coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
       coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM classes"""

SAVED_RETAIL_EVALUATION = f"""
WITH {_CLASSES}
SELECT target, sum(tp + fn)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
       avg(coalesce(tp / nullif(tp + fn, 0), 0)) AS sensitivity_macro,
       avg(coalesce(tn / nullif(tn + fp, 0), 0)) AS specificity_macro,
       avg(f1) AS f1_macro, sum(f1 * (tp + fn)) / n_rows AS f1_weighted
FROM classes GROUP BY target"""

RETAIL_METRICS_BY_PRODUCT = f"""
WITH {OUTCOMES},
labelled AS (SELECT * FROM outcomes WHERE actual IS NOT NULL AND product_id IS NOT NULL),
classes AS (
    SELECT target, product_id, label, avg(probability) AS confidence, {_ONE_VS_REST_COUNTS}
    FROM labelled JOIN (SELECT DISTINCT target, product_id, actual AS label FROM labelled) USING (target, product_id)
    GROUP BY target, product_id, label)
SELECT target, product_id,
       EXISTS (SELECT 1 FROM saved_weights
               WHERE model_name = target AND feature = 'product_id' AND category = product_id) AS known_product,
       sum(tp + fn)::BIGINT AS n_rows, sum(tp)::BIGINT AS hits, hits / n_rows AS accuracy,
       sum(f1 * (tp + fn)) / n_rows AS f1_weighted, max(confidence) AS mean_confidence
FROM classes GROUP BY target, product_id"""
