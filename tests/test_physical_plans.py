"""Tests for physical plan properties that affect query scalability."""

import pytest

from tabwright.plans.retail import transactions
from tabwright.plans.risk import monitoring, records
from tabwright.plans.wine import samples
from tabwright.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        samples.stratified_split,
        records.standard_scale,
        transactions.impute_mode,
        transactions.retail_prepare,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_binary_metrics_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(monitoring.binary_metrics(spark, small_dir))
    assert (
        "ReadSchema: struct<score_id:bigint,model_name:string,actual:int,score:double>"
        in plan
    )
    assert "In(actual, [0,1])" in plan and "partial_count" in plan
