"""Streaming queries over patient requests and logged risk scores.

No query uses a watermark, so late data is never dropped and results do not depend on arrival
order, micro-batch boundaries or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.dates import to_utc_date
from tabwright.operators import metrics
from tabwright.plans.risk import monitoring, reporting
from tabwright.sources.tables import table_path
from tabwright.streaming import runs
from tabwright.streaming.runs import Run
from tabwright.streaming.tables import AppendTable, KeyedTable

REQUEST_SCHEMA = (
    "request_id bigint, patient_id bigint, sent_at timestamp, payload string"
)
SCORE_SCHEMA = (
    "score_id bigint, model_name string, logged_at timestamp, actual int, score double"
)

REJECTED_BAND = "rejected"

_MODEL_DAY_KEYS = ["model_name", "logged_day"]


def reports_table(spark: SparkSession, output: str) -> AppendTable:
    schema = (
        "request_id bigint, sent_at timestamp, error string,"
        " risk_group string, risk_band string, risk_score double, survival_score double"
    )
    return AppendTable(spark, f"{output}/reports", schema)


def start_reports(requests: DataFrame, model_location: str, run: Run) -> StreamingQuery:
    """Start a query that appends one report or validation error per request ID to ``reports_table``."""
    spark = requests.sparkSession
    bundle = reporting.load_model(spark, model_location)
    table = reports_table(spark, run.output)

    def append_reports(batch_df: DataFrame, batch_id: int) -> None:
        table.append(reporting.risk_reports(batch_df, bundle).drop("score"), batch_id)

    return run.start(
        spark, _deduplicate_requests(requests).writeStream.foreachBatch(append_reports)
    )


def latest_risk_table(spark: SparkSession, output: str) -> KeyedTable:
    def get_latest_per_patient(df: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct("sent_at", "request_id", "risk_score", "risk_band")
        ).alias("newest")
        return (
            df.groupBy("patient_id")
            .agg(latest_record)
            .select(
                "patient_id",
                "newest.request_id",
                "newest.sent_at",
                "newest.risk_score",
                "newest.risk_band",
            )
        )

    schema = "patient_id bigint, request_id bigint, sent_at timestamp, risk_score double, risk_band string"
    return KeyedTable(
        spark, f"{output}/patients", schema, get_latest_per_patient, snapshot_every=16
    )


def start_latest_risk(
    requests: DataFrame, model_location: str, run: Run
) -> StreamingQuery:
    """Start a query that upserts each patient's latest valid report into ``latest_risk_table``.

    Deduplication is unnecessary because duplicates do not affect the max aggregation.
    """
    spark = requests.sparkSession
    bundle = reporting.load_model(spark, model_location)
    table = latest_risk_table(spark, run.output)

    def upsert_latest_risk(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = reporting.risk_reports(batch_df, bundle).filter(
            "risk_band IS NOT NULL"
        )
        table.upsert(
            valid_df.select(
                "patient_id", "request_id", "sent_at", "risk_score", "risk_band"
            ),
            batch_id,
        )

    patient_requests_df = requests.filter("patient_id IS NOT NULL")
    return run.start(
        spark, patient_requests_df.writeStream.foreachBatch(upsert_latest_risk)
    )


def daily_bands_table(spark: SparkSession, output: str) -> KeyedTable:
    def sum_request_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("sent_day", "risk_band").agg(
            F.sum("requests").alias("requests")
        )

    schema = "sent_day date, risk_band string, requests bigint"
    return KeyedTable(
        spark, f"{output}/daily_bands", schema, sum_request_counts, snapshot_every=1
    )


def start_daily_bands(
    requests: DataFrame, model_location: str, run: Run
) -> StreamingQuery:
    """Start a query that maintains request counts per UTC day and risk band in ``daily_bands_table``."""
    spark = requests.sparkSession
    bundle = reporting.load_model(spark, model_location)
    table = daily_bands_table(spark, run.output)

    def upsert_band_counts(batch_df: DataFrame, batch_id: int) -> None:
        bands_df = reporting.risk_reports(batch_df, bundle).select(
            to_utc_date("sent_at").alias("sent_day"),
            F.coalesce("risk_band", F.lit(REJECTED_BAND)).alias("risk_band"),
            F.lit(1).alias("requests"),
        )
        table.upsert(bands_df, batch_id)

    return run.start(
        spark,
        _deduplicate_requests(requests).writeStream.foreachBatch(upsert_band_counts),
    )


def daily_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    def aggregate_metrics(df: DataFrame) -> DataFrame:
        outcomes_df = df.groupBy(*_MODEL_DAY_KEYS).agg(
            *[F.sum(name).alias(name) for name in metrics.OUTCOMES]
        )
        return metrics.with_binary_rates(outcomes_df)

    schema = (
        "model_name string, logged_day date, tn bigint, fp bigint, fn bigint, tp bigint,"
        " accuracy double, sensitivity double, specificity double, f1 double"
    )
    return KeyedTable(
        spark, f"{output}/daily_metrics", schema, aggregate_metrics, snapshot_every=1
    )


def start_daily_metrics(log: DataFrame, run: Run) -> StreamingQuery:
    """Start a query that maintains confusion counts and rates per model and UTC day in ``daily_metrics_table``."""
    table = daily_metrics_table(log.sparkSession, run.output)

    def upsert_outcome_counts(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("logged_day", to_utc_date("logged_at"))
        table.upsert(monitoring.outcome_counts(dated_df, _MODEL_DAY_KEYS), batch_id)

    deduplicated_df = runs.deduplicate_stream(
        monitoring.filter_valid_scores(log), "score_id"
    )
    return run.start(
        log.sparkSession,
        deduplicated_df.writeStream.foreachBatch(upsert_outcome_counts),
    )


def risk_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patient requests as a stream and return the risk reports."""
    requests, run = _replay_requests(spark, data_dir)
    start_reports(requests, data_dir, run).awaitTermination()
    reports_df = reports_table(spark, run.output).read()
    return reports_df.withColumn("error", F.isnull("error")).withColumnRenamed(
        "error", "valid"
    )


def patient_latest_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patient requests as a stream and return each patient's latest risk."""
    requests, run = _replay_requests(spark, data_dir)
    start_latest_risk(requests, data_dir, run).awaitTermination()
    return latest_risk_table(spark, run.output).read()


def daily_risk_bands_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patient requests as a stream and return the daily counts per risk band."""
    requests, run = _replay_requests(spark, data_dir)
    start_daily_bands(requests, data_dir, run).awaitTermination()
    return daily_bands_table(spark, run.output).read()


def binary_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full score log as a stream and return the daily model metrics."""
    log, run = runs.create_replay_stream(
        spark, table_path(data_dir, monitoring.SCORE_LOG), SCORE_SCHEMA
    )
    start_daily_metrics(log, run).awaitTermination()
    return daily_metrics_table(spark, run.output).read()


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return runs.deduplicate_stream(
        requests.select("request_id", "sent_at", "payload"), "request_id"
    )


def _replay_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Run]:
    return runs.create_replay_stream(
        spark, table_path(data_dir, reporting.REQUESTS), REQUEST_SCHEMA
    )
