"""DuckDB SQL batch queries for each stream's expected output once all input has been processed."""

from tabwright.plans.retail.inference_sql import SALE_INFERENCE_JOB
from tabwright.plans.risk.monitoring_sql import DEDUPLICATED_SCORES, OUTCOMES_AND_RATES
from tabwright.plans.risk.reporting_sql import REPORTS

_DELIVERED_REPORTS = f"""{REPORTS},
delivered AS (
    SELECT * FROM reports
    JOIN (SELECT DISTINCT request_id, patient_id, make_timestamp(epoch_us(sent_at)) AS sent_at FROM patient_requests)
    USING (request_id))"""

RISK_REPORT_STREAM = f"""
WITH RECURSIVE {_DELIVERED_REPORTS}
SELECT request_id, sent_at, error IS NULL AS valid, risk_group, risk_band, risk_score, survival_score FROM delivered"""

PATIENT_LATEST_RISK_STREAM = f"""
WITH RECURSIVE {_DELIVERED_REPORTS}
SELECT patient_id, request_id, sent_at, risk_score, risk_band
FROM delivered
WHERE error IS NULL AND patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at DESC, request_id DESC) = 1"""

DAILY_RISK_BANDS_STREAM = f"""
WITH RECURSIVE {_DELIVERED_REPORTS}
SELECT sent_at::DATE AS sent_day, coalesce(risk_band, 'rejected') AS risk_band, count(*) AS requests
FROM delivered GROUP BY ALL"""

BINARY_METRICS_STREAM = f"""
WITH {DEDUPLICATED_SCORES}
SELECT model_name, make_timestamp(epoch_us(logged_at))::DATE AS logged_day, {OUTCOMES_AND_RATES}
FROM counted GROUP BY model_name, logged_day"""

SALE_INFERENCE_STREAM = f"""
SELECT request_id, target, error IS NULL AS valid, prediction, confidence, label_2, score_2, label_3, score_3
FROM sale_requests JOIN ({SALE_INFERENCE_JOB}) USING (request_id)"""
