"""Independent DuckDB reference SQL for the exact score log queries."""

from tabwright.plans.risk.records import FLAGS
from tabwright.plans.risk.reporting_sql import RISK_BAND

DEDUPLICATED_SCORES = "counted AS (SELECT DISTINCT * FROM risk_score_log WHERE actual IN (0, 1) AND score BETWEEN 0 AND 1)"

OUTCOMES_AND_RATES = """
count(*) FILTER (actual = 0 AND score <= 0.5) AS tn, count(*) FILTER (actual = 0 AND score > 0.5) AS fp,
count(*) FILTER (actual = 1 AND score <= 0.5) AS fn, count(*) FILTER (actual = 1 AND score > 0.5) AS tp,
(tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
coalesce(tn / nullif(tn + fp, 0), 0) AS specificity, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# ROC AUC via the Mann-Whitney U statistic, using each score's mid-rank within its group.
_AUC_SQL = """
(sum(actual * mid_rank) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS auc"""


def _mid_rank_sql(partition_by: str) -> str:
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2"


BINARY_METRICS = f"WITH {DEDUPLICATED_SCORES} SELECT model_name, {OUTCOMES_AND_RATES} FROM counted GROUP BY model_name"

ROC_AUC = f"""
WITH {DEDUPLICATED_SCORES}
SELECT model_name, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives, {_AUC_SQL}
FROM (SELECT *, {_mid_rank_sql("model_name")} AS mid_rank FROM counted)
GROUP BY model_name"""

ROC_CURVE = f"""
WITH {DEDUPLICATED_SCORES}
SELECT DISTINCT model_name, dense_rank() OVER above AS point_no, score AS threshold,
       (sum(actual) OVER above)::BIGINT AS tp, (sum(1 - actual) OVER above)::BIGINT AS fp,
       coalesce(tp / nullif(sum(actual) OVER model, 0), 0) AS sensitivity,
       coalesce((sum(1 - actual) OVER model - fp) / nullif(sum(1 - actual) OVER model, 0), 0) AS specificity
FROM counted
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)"""

RISK_BAND_OUTCOMES = f"""
WITH {DEDUPLICATED_SCORES},
bands AS (
    SELECT model_name, count(*) AS model_rows, unnest(['low', 'medium', 'high']) AS risk_band
    FROM counted GROUP BY model_name)
SELECT model_name, risk_band, count(score) AS n_rows, count(*) FILTER (actual = 1) AS deaths,
       100 * n_rows / model_rows AS percent, coalesce(deaths / nullif(n_rows, 0), 0) AS death_rate
FROM bands LEFT JOIN (SELECT *, {RISK_BAND} AS risk_band FROM counted) USING (model_name, risk_band)
GROUP BY model_name, risk_band, model_rows"""

RISK_METRICS_BY_FLAG = f"""
WITH {DEDUPLICATED_SCORES},
flagged AS (
    SELECT model_name, actual, score, unnest({list(FLAGS)}) AS flag, unnest([{", ".join(FLAGS)}]) AS flag_value
    FROM counted JOIN clinical_records USING (record_id))
SELECT model_name, flag, flag_value, {OUTCOMES_AND_RATES}, {_AUC_SQL}
FROM (SELECT *, {_mid_rank_sql("model_name, flag, flag_value")} AS mid_rank FROM flagged WHERE flag_value IN (0, 1))
GROUP BY model_name, flag, flag_value"""
