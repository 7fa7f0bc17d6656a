"""Independent DuckDB reference SQL for inference with the saved retail models."""

from tabwright.plans.requests_sql import parse_requests_sql
from tabwright.plans.retail.transactions import CATEGORICAL, FEATURES, ROLES, TARGETS
from tabwright.plans.retail.transactions_sql import RETAIL_PREPARE

_PARSED_REQUESTS = parse_requests_sql("sale_requests", "product_category")

# CTEs that score every id in "inputs" with every saved model.
_RANKED_PREDICTIONS = """
terms AS (
    SELECT id, model_name, feature,
           CASE WHEN feature_role = 'categorical' THEN coalesce(text, fill_text) ELSE '' END AS category,
           CASE WHEN feature_role = 'categorical' THEN 1
                ELSE (CASE WHEN isfinite(number) THEN number ELSE fill_number END - center) / spread END AS x
    FROM inputs JOIN saved_features USING (feature)),
margins AS (
    SELECT id, model_name AS target, class_label, sum(weight * x) AS margin
    FROM (SELECT * FROM terms UNION ALL SELECT DISTINCT id, model_name, 'intercept', '', 1 FROM terms)
    JOIN saved_weights USING (model_name, feature, category)
    GROUP BY id, model_name, class_label),
ranked AS MATERIALIZED (
    SELECT id, target, class_label,
           row_number() OVER (PARTITION BY id, target ORDER BY margin DESC, class_label) AS place,
           1 / (1 + exp(-margin)) / sum(1 / (1 + exp(-margin))) OVER (PARTITION BY id, target) AS probability
    FROM margins),
top_three AS (
    SELECT id, target,
           max(class_label) FILTER (place = 1) AS prediction,
           round(max(probability) FILTER (place = 1), 4) AS confidence,
           max(class_label) FILTER (place = 2) AS label_2, round(max(probability) FILTER (place = 2), 4) AS score_2,
           max(class_label) FILTER (place = 3) AS label_3, round(max(probability) FILTER (place = 3), 4) AS score_3
    FROM ranked GROUP BY id, target)"""

# CTEs ending in "outcomes", which has one row per transaction and target.
OUTCOMES = f"""
dated AS MATERIALIZED ({RETAIL_PREPARE}),
inputs AS (
    SELECT row_id AS id, unnest({list(ROLES.numeric)}) AS feature, unnest([{", ".join(ROLES.numeric)}]) AS number,
           NULL::VARCHAR AS text
    FROM dated
    UNION ALL
    SELECT row_id, unnest({list(CATEGORICAL)}), NULL, unnest([{", ".join(CATEGORICAL)}]) FROM dated),
{_RANKED_PREDICTIONS},
outcomes AS (
    SELECT id, product_id, target, actual, class_label AS predicted, probability
    FROM (SELECT row_id AS id, product_id, unnest({list(TARGETS)}) AS target, unnest([{", ".join(TARGETS)}]) AS actual
          FROM dated)
    JOIN ranked USING (id, target) WHERE place = 1)"""

SALE_INFERENCE_JOB = f"""
WITH {_PARSED_REQUESTS}, {_RANKED_PREDICTIONS}
SELECT id AS request_id, target, error, prediction, confidence, label_2, score_2, label_3, score_3
FROM (SELECT *, unnest({list(TARGETS)}) AS target FROM verdicts) LEFT JOIN top_three USING (id, target)"""

_REQUEST_VALUES = ", ".join(
    f"max({'text' if name in CATEGORICAL else 'number'}) FILTER (feature = '{name}') AS {name}"
    for name in FEATURES
)

SALE_REQUEST_ALIGNMENT = f"""
WITH {_PARSED_REQUESTS}
SELECT id AS request_id, error, {_REQUEST_VALUES}
FROM verdicts LEFT JOIN inputs USING (id)
GROUP BY id, error"""

RETAIL_TOP_PROBABILITIES = (
    f"WITH {OUTCOMES} SELECT id AS row_id, * EXCLUDE (id) FROM top_three"
)

RETAIL_CLASS_PROBABILITIES = f"""
WITH {OUTCOMES}
SELECT id AS row_id, class_label, probability, place = 1 AS is_predicted FROM ranked WHERE target = 'payment_method'"""

EXEMPLAR_REPLAY_JOB = f"""
WITH {OUTCOMES},
judged AS (
    SELECT id, count(*) FILTER (actual = predicted) AS hits, sum(probability) AS certainty FROM outcomes GROUP BY id),
chosen AS (
    SELECT coalesce((SELECT min(id) FROM judged WHERE hits = 3 AND certainty >= 1.5),
                    (SELECT id FROM judged ORDER BY hits DESC, certainty DESC, id LIMIT 1)) AS id)
SELECT target, id AS row_id, actual AS expected, prediction, confidence, label_2, score_2, label_3, score_3
FROM chosen JOIN outcomes USING (id) JOIN top_three USING (id, target)"""
