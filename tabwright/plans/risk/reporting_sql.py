"""Independent DuckDB reference SQL for the queries that use the saved random forest."""

from tabwright.plans.requests_sql import parse_requests_sql
from tabwright.plans.risk.records import FEATURES, FLAGS, ROLES

RISK_BAND = "CASE WHEN score < 0.35 THEN 'low' WHEN score < 0.65 THEN 'medium' WHEN score >= 0.65 THEN 'high' END"

_PARSED_REQUESTS = parse_requests_sql("patient_requests", "risk_forest")

# Score each id in "inputs" by recursively traversing every tree.
_SCORES = """
scaled AS MATERIALIZED (
    SELECT id, feature, (number - center) / spread AS x
    FROM inputs JOIN saved_features USING (feature) WHERE model_name = 'risk_forest'),
walk(id, tree_no, node_no) AS (
    SELECT id, unnest((SELECT list(tree_no) FROM saved_forest WHERE node_no = 1)), 1::BIGINT
    FROM (SELECT DISTINCT id FROM scaled)
    UNION ALL
    SELECT id, tree_no, 2 * walk.node_no + (x > threshold)::INTEGER
    FROM walk JOIN saved_forest USING (tree_no, node_no) JOIN scaled USING (id, feature)),
scores AS (
    SELECT id, sum(positives / (negatives + positives) ORDER BY tree_no) / count(*) AS score
    FROM walk JOIN saved_forest USING (tree_no, node_no) WHERE feature = '' GROUP BY id)"""

# CTEs ending in "reports", which has one row per distinct patient request.
REPORTS = f"""{_PARSED_REQUESTS}, {_SCORES},
reports AS (
    SELECT id AS request_id, error,
           CASE WHEN score > 0.5 THEN 'high risk' WHEN score <= 0.5 THEN 'low risk' END AS risk_group,
           {RISK_BAND} AS risk_band, round_even(score, 4) AS risk_score, round_even(1 - score, 4) AS survival_score
    FROM verdicts LEFT JOIN scores USING (id))"""

SAVED_FOREST_TOP_FEATURES = """
WITH nodes AS (SELECT *, negatives::DOUBLE * positives / (negatives + positives) AS mass FROM saved_forest),
splits AS (
    SELECT parent.tree_no, parent.feature, parent.mass - sum(child.mass) AS gain
    FROM nodes parent JOIN nodes child ON child.tree_no = parent.tree_no AND child.node_no // 2 = parent.node_no
    GROUP BY parent.tree_no, parent.node_no, parent.feature, parent.mass),
trees AS (SELECT tree_no, sum(gain) AS total FROM splits GROUP BY tree_no HAVING total > 0),
shares AS (
    SELECT feature, sum(gain / total) / (SELECT count(*) FROM trees) AS share
    FROM splits JOIN trees USING (tree_no) GROUP BY feature)
SELECT feature, coalesce(share, 0) AS importance,
       row_number() OVER (ORDER BY coalesce(share, 0) DESC, feature_no)::INTEGER AS rank, rank <= 5 AS in_top_five
FROM saved_features LEFT JOIN shares USING (feature)
WHERE model_name = 'risk_forest'"""

RISK_REPORT_JOB = f"""
WITH RECURSIVE {REPORTS}
SELECT *, CASE WHEN error IS NULL THEN 'risk_forest' END AS model_name,
       CASE WHEN error IS NULL THEN (
           SELECT string_agg(feature, ',' ORDER BY rank) FROM ({SAVED_FOREST_TOP_FEATURES}) WHERE in_top_five
       ) END AS top_features
FROM reports"""

_REQUEST_VALUES = ", ".join(
    f"(max(number) FILTER (feature = '{name}'))::{'INTEGER' if name in FLAGS else 'DOUBLE'} AS {name}"
    for name in FEATURES
)

PATIENT_REQUEST_VALIDATION = f"""
WITH {_PARSED_REQUESTS}
SELECT id AS request_id, error, {_REQUEST_VALUES}
FROM verdicts LEFT JOIN inputs USING (id)
GROUP BY id, error"""

CLINICAL_BATCH_SCORING = f"""
WITH RECURSIVE verdicts AS (
    SELECT *, record_id AS id,
           CASE {" ".join(f"WHEN {name} IS NULL OR {name} NOT IN (0, 1) THEN 'flag:{name}'" for name in FLAGS)}
                {" ".join(f"WHEN isfinite({name}) IS NOT TRUE THEN 'value:{name}'" for name in ROLES.continuous)}
           END AS error
    FROM clinical_records),
inputs AS (
    SELECT id, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS number
    FROM verdicts WHERE error IS NULL),
{_SCORES}
SELECT record_id, error, score, (score > 0.5)::INTEGER AS predicted, {RISK_BAND} AS risk_band
FROM verdicts LEFT JOIN scores USING (id)"""
