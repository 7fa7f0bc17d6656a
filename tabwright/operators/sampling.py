"""Stratified splits and folds with exact class quotas.

Each row's unique key is hashed. Within a class, the rows with the smallest hashes fill the first
quota, the next ones the second, and so on. Only the hash thresholds between quotas are computed,
so assigning a row is a comparison: the table is neither shuffled nor sorted, and the result is
independent of row order and partitioning.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.draws import DEFAULT_SEED, random_long
from tabwright.functions.values import column, value_at, index_of
from tabwright.operators.profile import class_counts
from tabwright.operators.ranking import RankProbe, values_at_ranks

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
EXCLUDED = "excluded"
TEST_FRACTION = 0.25

_LOWEST_DRAW = -(1 << 63)
_HIGHEST_DRAW = (1 << 63) - 1


@dataclass(frozen=True)
class Split:
    """An expression assigning each row to a split (``side``), and each split's per-class quotas."""

    side: Column
    quotas: dict[str, dict]

    @property
    def labels(self) -> list:
        """The included class labels, in sorted order."""
        return list(self.quotas[TRAIN])

    def rows(self, *split_names: str) -> int:
        return sum(sum(self.quotas[split_name].values()) for split_name in split_names)


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: float = TEST_FRACTION,
    validation_share: float = 0.0,
    min_class_rows: int = 2,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out ``test_fraction`` of the rows, then ``validation_share`` of the rest, rounding both up.

    Unlabelled rows and classes with fewer than ``min_class_rows`` rows are marked ``excluded``.
    """
    class_sizes = class_counts(df, label, min_class_rows)
    train_val_quotas = _quotas_after_holdout(class_sizes, test_fraction)
    train_quotas = _quotas_after_holdout(train_val_quotas, validation_share)
    quotas = {
        TRAIN: train_quotas,
        VALIDATION: {
            name: train_val_quotas[name] - train_quotas[name] for name in class_sizes
        },
        TEST: {
            name: class_sizes[name] - train_val_quotas[name] for name in class_sizes
        },
    }
    quotas_by_class = {
        name: [quota[name] for quota in quotas.values()] for name in class_sizes
    }
    split_index = _assign_quota_index(
        df, label, random_long(seed, f"split:{label}", column(key)), quotas_by_class
    )
    return Split(F.coalesce(value_at(quotas, split_index), F.lit(EXCLUDED)), quotas)


def stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each labelled row a 1-based fold number. Fold sizes differ by at most 1, overall and per class."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    quotas, offset = {}, 0
    for name, size in class_counts(df, label).items():
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        quotas[name] = [
            size // num_folds + ((fold - offset) % num_folds < size % num_folds)
            for fold in range(num_folds)
        ]
        offset += size
    return (
        _assign_quota_index(
            df, label, random_long(seed, f"fold:{label}", column(key)), quotas
        )
        + 1
    )


def proportional_quotas(class_sizes: Mapping, sample_size: int) -> dict:
    """Allocate ``sample_size`` rows across classes by largest remainder; ties go to the earlier class."""
    total = sum(class_sizes.values()) or 1
    quotas = {name: size * sample_size // total for name, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda name: -(class_sizes[name] * sample_size % total)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _quotas_after_holdout(class_sizes: Mapping, holdout_fraction: float) -> dict:
    if not 0 <= holdout_fraction < 1:
        raise ValueError(
            f"A held-out share must be at least 0 and below 1, not {holdout_fraction}."
        )
    total = sum(class_sizes.values())
    return proportional_quotas(
        class_sizes, total - math.ceil(total * Fraction(str(holdout_fraction)))
    )


def _assign_quota_index(
    df: DataFrame, label: str, row_hash: Column, quotas: Mapping[object, Sequence[int]]
) -> Column:
    """Return the index of the quota each row is assigned to, or null if its class has no quotas."""
    if not quotas:
        return F.lit(None).cast("int")
    class_index = index_of(column(label), list(quotas))
    end_ranks = [
        list(itertools.accumulate(class_quotas)) for class_quotas in quotas.values()
    ]
    probes = [
        _build_rank_probe(index, rank, ranks[-1])
        for index, ranks in enumerate(end_ranks)
        for rank in sorted(set(ranks[:-1]) - {0})
    ]
    hashes_df = df.select(class_index.alias("group_no"), row_hash.alias("value"))
    boundary_hashes = values_at_ranks(
        hashes_df, probes, 4 * _rank_error_bound(max(ranks[-1] for ranks in end_ranks))
    )
    thresholds = {
        (probe.group_no, probe.rank): value + 1
        for probe, value in zip(probes, boundary_hashes)
    }

    threshold_flags = []
    for quota_index in range(len(end_ranks[0]) - 1):
        class_thresholds = [
            thresholds.get((index, ranks[quota_index]), _LOWEST_DRAW)
            for index, ranks in enumerate(end_ranks)
        ]
        threshold_flags.append(
            (row_hash >= value_at(class_thresholds, class_index, "bigint")).cast("int")
        )
    return sum(threshold_flags)


def _build_rank_probe(class_index: int, rank: int, size: int) -> RankProbe:
    """Build a probe bounding the ``rank``-th smallest of ``size`` uniform hashes around its expected value."""

    def estimate_hash(position: int) -> int:
        return min(
            max(_LOWEST_DRAW + (position << 64) // size, _LOWEST_DRAW), _HIGHEST_DRAW
        )

    return RankProbe(
        class_index,
        rank,
        estimate_hash(rank - _rank_error_bound(size)),
        estimate_hash(rank + _rank_error_bound(size)),
    )


def _rank_error_bound(size: int) -> int:
    """Bound a hash's deviation from its expected rank.

    By Hoeffding's inequality, a larger deviation has probability below 1e-21.
    """
    return 5 * math.isqrt(size) + 6
