import numpy as np
import pandas as pd
import pytest

from tabwright import cli
from tabwright.plans.retail import transactions
from tabwright.runtime.bounds import local_table
from tabwright.sources.tables import read_table
from tests.helpers import rows


def test_training_from_fallback_csv_saves_metrics_reports_and_replayable_exemplar(
    spark, learnable_dir, tmp_path
):
    export = (
        read_table(spark, learnable_dir, "retail_transactions").drop("row_id").toArrow()
    )
    export = export.to_pandas(integer_object_nulls=True)
    export.to_csv(tmp_path / "export.csv", index=False)
    output_dir = tmp_path / "run"
    cli.main(
        [
            "train-retail",
            "--input",
            "absent.csv",
            "--fallback-folder",
            str(tmp_path),
            "--output",
            str(output_dir),
        ]
    )

    summary = pd.read_csv(output_dir / "metrics.csv", index_col="target")
    assert tuple(summary.index) == transactions.TARGETS
    assert (
        summary.train_rows + summary.test_rows == export[summary.index].count()
    ).all()
    assert (summary.sensitivity_macro > [0.7, 0.3, 0.3]).all()
    for target in summary.index:
        rates = pd.read_csv(output_dir / "reports" / f"{target}_class_rates.csv")
        assert (len(rates), rates.support.sum()) == (
            summary.classes[target],
            summary.test_rows[target],
        )
        assert rates.specificity.mean() == pytest.approx(
            summary.specificity_macro[target]
        )

    replay = pd.read_csv(output_dir / "reports" / "exemplar_replay.csv")
    assert (
        list(replay.prediction)
        == list(replay.expected)
        == list(export.loc[replay.row_id[0] - 1, replay.target])
    )
    assert replay.confidence.sum() >= 1.5


def test_cli_reports_clear_error_for_missing_model(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["replay-exemplar", "--model", str(tmp_path)])
    assert "train first" in capsys.readouterr().err


def test_calendar_features_accept_only_listed_date_formats_or_typed_dates(spark):
    valid_dates = ["2024-02-29", "2024-02-29 23:59:59", "29/02/2024", "20240229"]
    invalid_dates = [
        "2024-02-29 24:00:00",
        "29/02/2023",
        "00000229",
        "9/02/2024",
        " 20240229",
        "20240229\n",
    ]
    invalid_dates += ["\u0662\u0660240229", "", None]
    dates_df = local_table(
        spark, zip(valid_dates + invalid_dates), "purchase_date string"
    )
    leap_day = (2, 29, 3)
    all_null = (None, None, None)

    def collect_calendar_features(df, *date_formats):
        return [
            tuple(row[1:])
            for row in transactions.with_calendar_features(df, *date_formats).collect()
        ]

    assert collect_calendar_features(dates_df, transactions.SHOP_DATE_FORMATS) == [
        leap_day
    ] * 4 + [all_null] * len(invalid_dates)
    assert collect_calendar_features(dates_df) == [leap_day] + [all_null] * (
        3 + len(invalid_dates)
    )
    for typed_literal in (
        "DATE'2024-02-29'",
        "TIMESTAMP'2024-02-29 23:00:00Z'",
        "TIMESTAMP_NTZ'2024-02-29 23:00:00'",
    ):
        assert collect_calendar_features(
            spark.sql(f"SELECT {typed_literal} AS purchase_date")
        ) == [leap_day]
