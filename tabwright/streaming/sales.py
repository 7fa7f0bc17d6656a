"""Streaming inference for sale requests. The stream is stateless, so duplicate requests are scored again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.plans.retail import inference
from tabwright.sources.tables import table_path
from tabwright.streaming.runs import Run, create_replay_stream
from tabwright.streaming.tables import AppendTable

REQUEST_SCHEMA = "request_id bigint, payload string"
REPLY_SCHEMA = (
    "request_id bigint, target string, error string, prediction string, confidence double,"
    " label_2 string, score_2 double, label_3 string, score_3 double"
)


def replies_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/replies", REPLY_SCHEMA)


def start_replies(requests: DataFrame, model_location: str, run: Run) -> StreamingQuery:
    """Start a query that appends one reply per request and target to ``replies_table``.

    Each micro-batch is scored as a static DataFrame so that a skewed category can be split if the
    weights cannot be broadcast.
    """
    spark = requests.sparkSession
    model_bundle = inference.load_models(spark, model_location)
    output_table = replies_table(spark, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.append(inference.sale_replies(batch_df, model_bundle), batch_id)

    return run.start(spark, requests.writeStream.foreachBatch(process_batch))


def sale_inference_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sale requests as a stream and return the replies."""
    requests, config = create_replay_stream(
        spark, table_path(data_dir, inference.REQUESTS), REQUEST_SCHEMA
    )
    start_replies(requests, data_dir, config).awaitTermination()
    replies_df = replies_table(spark, config.output).read()
    return replies_df.withColumn("error", F.isnull("error")).withColumnRenamed(
        "error", "valid"
    )
