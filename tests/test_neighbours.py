import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tabwright.plans.risk import records
from tabwright.plans.wine import samples
from tabwright.runtime import bounds
from tests.helpers import (
    assert_interpolated,
    compute_distances,
    collect_as_pandas,
    rows,
)

FEATURES = ["a", "b", "c"]


def create_points_df(spark, points, labels):
    data = [
        (key, label, *point)
        for key, (label, point) in enumerate(zip(labels, points.tolist()))
    ]
    return bounds.local_table(
        spark, data, "id bigint, label string, a double, b double, c double"
    )


def test_approximate_neighbours_meet_recall_threshold(spark, learnable_dir):
    valid_pdf = (
        collect_as_pandas(records.load_valid_records(spark, learnable_dir))
        .set_index("record_id")
        .astype(float)
    )
    continuous = valid_pdf[records.ROLES.continuous]
    valid_pdf[records.ROLES.continuous] = (
        continuous - continuous.mean()
    ) / continuous.std(ddof=0)
    neighbours = collect_as_pandas(
        records.class_neighbours_approx(spark, learnable_dir),
        "record_id",
        "neighbour_no",
    )
    assert len(neighbours.drop_duplicates(["record_id", "neighbour_id"])) == 5 * len(
        valid_pdf
    )
    for outcome, class_pdf in valid_pdf.groupby("death_event"):
        pairs = neighbours[neighbours.death_event == outcome].head(10_000)
        distances = compute_distances(
            class_pdf.to_numpy(), class_pdf.index.get_indexer(pairs.record_id[::5])
        )
        neighbour_distances = np.take_along_axis(
            distances,
            class_pdf.index.get_indexer(pairs.neighbour_id).reshape(-1, 5),
            axis=1,
        )
        np.testing.assert_allclose(
            pairs.distance, neighbour_distances.ravel(), atol=1e-9
        )
        assert (
            neighbour_distances <= np.sort(distances, axis=1)[:, [4]] + 1e-9
        ).mean() >= 0.9


def test_smote_oversamples_every_wine_grade_to_majority_class_size(spark, small_dir):
    resampled_pdf = collect_as_pandas(
        samples.smote_multiclass(spark, small_dir), "quality", "row_no"
    )
    original_pdf = resampled_pdf[resampled_pdf.sample_id.notna()]
    majority_size = original_pdf.quality.value_counts().max()
    for _, grade_pdf in resampled_pdf.groupby("quality"):
        assert list(grade_pdf.row_no) == list(range(1, majority_size + 1))
        assert (
            grade_pdf.sample_id.head(
                grade_pdf.sample_id.count()
            ).is_monotonic_increasing
            and grade_pdf.sample_id.count() > 1
        )
    stddevs = original_pdf.loc[:, "fixed_acidity":].std(ddof=0)
    assert_interpolated(
        resampled_pdf[resampled_pdf.sample_id.isna()],
        original_pdf.set_index("sample_id"),
        "quality",
        stddevs,
    )
