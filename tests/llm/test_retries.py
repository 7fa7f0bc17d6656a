"""Operators that write files directly from tasks must be unaffected by output from failed task attempts."""

import pytest
from pyspark import TaskContext

from tabwright.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.stored_token_ids, queries.archived_pages, queries.language_model_scores],
)
def test_results_are_unchanged_when_tasks_fail_after_writing(
    spark, data_root, tmp_path, monkeypatch, query
):
    data_dir = f"{data_root}/sf0.001"
    dataframe_cls = type(spark.range(0))
    expected = sorted(query(spark, data_dir).collect())
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                if (
                    task_context.attemptNumber() == 0
                    and task_context.partitionId() % 2 == 0
                ):
                    (tmp_path / f"lost-{task_context.taskAttemptId()}").touch()
                    raise RuntimeError("This loss is made up for the test.")
                yield batch

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    results = sorted(query(spark, data_dir).collect())
    assert any(tmp_path.iterdir())
    assert list(map(tuple, results)) == [pytest.approx(tuple(row)) for row in expected]
