import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.llm.support import files
from tabwright.llm.support.components import connected_components
from tabwright.llm.support.exchange import MESSAGE_SCHEMA, Exchange
from tabwright.llm.support.frames import IntermediateTables, with_group_minimum
from tabwright.llm.support.words import WHITE_SPACE, Words
from tests.llm.texts import tokenize_words


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé\0 \n", max_size=12)
        | st.text("ab", min_size=60, max_size=80),
        max_size=6,
    )
)
def test_word_splitting_and_hashes_match_regex_tokenizer(texts):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], WHITE_SPACE)
    expected = [word.encode() for text in texts for word in tokenize_words(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts().tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_exchange_routes_records_to_shards_unchanged(spark, fan_out):
    exchange = Exchange(shards=20, fan_out=fan_out)
    edge_values = np.array([0, -1, 2**32 - 2, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)])

    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(ids % 20, np.stack([ids, edge_values[ids % 7]]))

    def echo(shard, chunks):
        for ids, values in chunks:
            yield pa.record_batch(
                {"id": ids, "shard": np.full(len(ids), shard), "value": values}
            )

    received_df = exchange.receive(
        spark.range(500).mapInArrow(send, MESSAGE_SCHEMA),
        echo,
        "id long, shard long, value long",
    )
    assert sorted(map(tuple, received_df.collect())) == [
        (n, n % 20, edge_values[n % 7]) for n in range(500)
    ]


def test_group_minimum_handles_skewed_key(spark):
    df = spark.range(10, 3_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    result_df = with_group_minimum(df, "key", F.col("id"), "least", spread_by="id")
    assert result_df.filter("least = if(key = -1, 12, id)").count() == 2_990


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [
        (1_000, leaf) for leaf in range(100, 400)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"),
        IntermediateTables(spark, "test"),
    )
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [61, 301]


def test_failed_write_publishes_nothing_and_retry_succeeds(tmp_path):
    path = tmp_path / "part"
    with pytest.raises(RuntimeError), files.publishing(str(path)) as stream:
        stream.write(b"half")
        raise RuntimeError("the task dies")
    assert not path.exists()
    with files.publishing(f"file://{path}") as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"
