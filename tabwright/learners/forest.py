"""Random forests (Breiman, 2001) and extremely randomised trees (Geurts et al., 2006).

Spark's built-in forest is limited to depth 30, has no minimum split size or random thresholds, and
collects the whole model in one process. These estimators have none of those limits, and a search over
tree counts, depths and split sizes trains its trees once rather than once per candidate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.features.stage import NamedParam
from tabwright.functions.draws import DEFAULT_SEED
from tabwright.functions.values import column, value_at
from tabwright.learners import splits
from tabwright.learners.base import (
    Classifier,
    ClassifierModel,
    Examples,
    TrainingSet,
    feature_array,
)
from tabwright.learners.binning import Bins, find_bins
from tabwright.learners.growth import grow_forest, bytes_per_node
from tabwright.learners.nodes import UNLIMITED_DEPTH, read_tree_chunks
from tabwright.learners.voting import (
    WALKS_PER_TASK,
    ForestView,
    WholeForest,
    predict_proba_by_join,
)
from tabwright.operators.routing import LEAF
from tabwright.operators.selection import feature_importances
from tabwright.runtime import bounds
from tabwright.runtime.arrays import concat, splitmix64, to_columns, to_lists
from tabwright.runtime.session import ship_package
from tabwright.runtime.storage import materialise
from tabwright.runtime.threads import parallel_map

CRITERIA = ("gini", "entropy")

_ROWS_PER_TASK = 1_000
_SHARED_PARAMS = ("numTrees", "maxDepth", "minSplit", "minLeaf")


class _ForestClassifier(Classifier):
    numTrees = NamedParam("the number of trees", 100)
    maxDepth = NamedParam("the greatest depth of a tree; null for unlimited")
    minSplit = NamedParam("the fewest distinct rows in a node that is split", 2)
    minLeaf = NamedParam("the fewest distinct rows in a leaf", 1)
    criterion = NamedParam("the impurity that splits reduce: gini or entropy", "gini")
    featuresPerSplit = NamedParam(
        "the features drawn per node; null for the square root of all"
    )
    balanced = NamedParam("whether all classes get the same total weight", False)
    seed = NamedParam("the seed of all random draws", DEFAULT_SEED)

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        return self._grow(dataset, [self.settings])[0]

    def predict_candidates(
        self, train_df: DataFrame, val_df: DataFrame, param_maps: Sequence[dict]
    ) -> DataFrame:
        """Return ``actual`` and ``predicted`` labels per validation row and ``candidate`` (index in ``param_maps``).

        The predictions match those of separately fitted models, at the cost of fitting only the largest.
        """
        settings = self.settings
        examples_df = val_df.select(
            feature_array(val_df, settings.featuresCol).alias("features"),
            column(settings.labelCol).alias("actual"),
        )

        def predict_group(group: tuple[_ForestClassifier, dict]) -> DataFrame:
            estimator, candidates = group
            model, views = estimator._grow(train_df, list(candidates.values()))
            return model.view_shares(examples_df, views).select(
                value_at(candidates, "view").alias("candidate"),
                "actual",
                model.likeliest(F.col("shares")).alias("predicted"),
            )

        groups = self._variants(param_maps, free=_SHARED_PARAMS)
        return reduce(
            DataFrame.union, parallel_map(train_df.sparkSession, predict_group, groups)
        )

    def sharing_trees(self, param_maps: Sequence[dict]) -> list[list[int]]:
        """Return the candidate indices, grouped by the trained forest that they share."""
        return [
            list(candidates)
            for _, candidates in self._variants(param_maps, free=_SHARED_PARAMS)
        ]

    def _grow(
        self, dataset: DataFrame, configs: list[SimpleNamespace]
    ) -> tuple["ForestModel", list[ForestView]]:
        """Train one shared forest and return it with a view for each of ``configs``."""
        settings = self.settings
        if settings.criterion not in CRITERIA:
            raise ValueError(
                f"The criterion must be one of {CRITERIA}, not {settings.criterion!r}."
            )
        trees, views = _plan_shared_trees(configs, settings.seed)
        with self._training_set(dataset, _ROWS_PER_TASK) as training:
            class_counts = training.class_rows
            split_config = splits.SplitConfig(
                trees=trees,
                width=training.width,
                features_per_split=min(
                    settings.featuresPerSplit or math.isqrt(training.width),
                    training.width,
                ),
                class_weights=(
                    class_counts.mean() / class_counts
                    if settings.balanced
                    else np.ones(len(class_counts))
                ),
                criterion=settings.criterion,
                bootstrap=settings.bootstrap,
                bins=self._bin_features(training),
            )
            chunks_df = grow_forest(
                training.blocks, split_config, int(class_counts.sum())
            )
        num_nodes, max_group_id = chunks_df.agg(F.sum("size"), F.max("grove")).first()
        model = ForestModel(
            **training.model_settings,
            numTrees=len(trees.seed),
            numNodes=num_nodes,
            numGroves=max_group_id + 1,
            criterion=settings.criterion,
            classWeights=split_config.class_weights.tolist(),
            pieces=chunks_df,
        )
        return model, views

    def _bin_features(self, training: TrainingSet) -> Bins | None:
        """Hook for subclasses to add bin codes to the blocks and return the bins. Does nothing by default."""
        return None


class RandomForest(_ForestClassifier):
    """Trains trees on bootstrap samples, choosing each node's best split over a random subset of features."""

    bootstrap = NamedParam("whether each tree draws its own sample of the rows", True)
    maxBins = NamedParam("the most bins per feature in the first look for a cut", 4_096)

    def _bin_features(self, training: TrainingSet) -> Bins:
        bins = find_bins(training.blocks, self.settings.maxBins)

        def encode_block(block: Examples) -> Examples:
            # Exact bins preserve the ordering of the values, so the much smaller codes can replace them.
            codes = bins.codes(block.columns)
            return block._replace(
                columns=codes if bins.is_exact else block.columns, codes=codes
            )

        training.blocks.rewrite(encode_block)
        return bins


class ExtraTrees(_ForestClassifier):
    """Trains trees on all rows, choosing each split from one uniform random threshold per sampled feature."""

    bootstrap = NamedParam("whether each tree draws its own sample of the rows", False)


class ForestModel(ClassifierModel):
    """Predicts by averaging the weighted class probabilities of the leaves that a row reaches.

    A forest that exceeds the broadcast limit is joined to the rows instead. Streaming queries must run
    that join inside ``foreachBatch``.
    """

    numTrees = NamedParam("the number of trees", 0)
    numNodes = NamedParam("the number of nodes in all trees", 0)
    numGroves = NamedParam("the number of groups in which the trees are stored", 1)
    criterion = NamedParam("the impurity that the splits reduced", "gini")
    classWeights = NamedParam("the weight of a row of each class", ())
    tables = ("pieces",)

    def importances(self, feature_names: Sequence[str]) -> DataFrame:
        """Return each ``feature`` with its ``importance`` and ``rank``, based on impurity decrease."""
        ship_package(self.pieces.sparkSession)
        names = pa.array(feature_names)
        weights = np.array(self.settings.classWeights)
        criterion = self.settings.criterion

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for nodes in (
                chunk.nodes for batch in batches for chunk in read_tree_chunks(batch)
            ):
                impurity = splits.weighted_impurity(
                    nodes.counts.T.astype(float), weights, criterion
                )
                internal = np.flatnonzero(nodes.feature != LEAF)
                gain = (
                    impurity[internal]
                    - impurity[nodes.left[internal]]
                    - impurity[nodes.left[internal] + 1]
                )
                gain[np.abs(gain) < 1e-12 * impurity[internal]] = 0
                trees = nodes.tree[internal].astype(np.int32)
                features = names.take(nodes.feature[internal])
                yield pa.record_batch(
                    {"tree_no": trees, "feature": features, "gain": gain}
                )

        return feature_importances(
            self.pieces.mapInArrow(
                compute_gains, "tree_no int, feature string, gain double"
            ),
            feature_names,
        )

    def view_shares(self, df: DataFrame, views: Sequence[ForestView]) -> DataFrame:
        """Score ``features`` under each ``view``, returning the ``actual`` label and probabilities (``shares``)."""
        if not self._fits_broadcast():
            return self._joined(df, F.col("features"), views).select(
                "actual", "_votes.*"
            )
        spark = df.sparkSession
        num_features = self.settings.width
        broadcast_forest = spark.sparkContext.broadcast(self._scorer())

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = to_columns(batch["features"], num_features)
                for view_id, view in enumerate(views):
                    probs = to_lists(broadcast_forest.value.as_seen_by(view)(columns))
                    yield pa.record_batch(
                        {
                            "actual": batch["actual"],
                            "view": [view_id] * len(batch),
                            "shares": probs,
                        }
                    )

        num_traversals = df.count() * sum(view.trees for view in views)
        df = df.repartition(math.ceil((num_traversals + 1) / WALKS_PER_TASK))
        schema = f"actual {self.settings.labelType}, view bigint, shares array<double>"
        return df.mapInArrow(score_partition, schema).withColumn(
            "view", F.col("view").cast("int")
        )

    def _with_shares(self, dataset: DataFrame) -> DataFrame:
        if self._fits_broadcast():
            return super()._with_shares(dataset)
        features = feature_array(dataset, self.settings.featuresCol)
        full_view = ForestView(0, self.settings.numTrees)
        scored_df = self._joined(dataset, features, [full_view])
        return scored_df.withColumn("_shares", F.col("_votes.shares")).drop("_votes")

    def _fits_broadcast(self) -> bool:
        return bounds.fits_broadcast(
            self.settings.numNodes * bytes_per_node(len(self.settings.classes))
        )

    def _joined(
        self, dataset: DataFrame, features: Column, views: Sequence[ForestView]
    ) -> DataFrame:
        """Score with a join, returning each row once per view with a ``_votes`` struct of ``view`` and ``shares``."""
        settings = self.settings
        weights = np.array(self.settings.classWeights)
        keyed_df = materialise(
            dataset.withColumn("_row_id", F.monotonically_increasing_id())
        )
        features_df = keyed_df.select(
            F.col("_row_id").alias("row_id"), features.alias("features")
        )
        votes_df = predict_proba_by_join(
            features_df, self.pieces, settings.numGroves, views, weights, settings.width
        )
        votes_df = votes_df.selectExpr("row_id AS _row_id", "(view, shares) AS _votes")
        return keyed_df.join(votes_df, "_row_id").drop("_row_id")

    def _scorer(self) -> WholeForest:
        return WholeForest.of(
            list(read_tree_chunks(self.pieces.toArrow())),
            np.array(self.settings.classWeights),
        )


def _plan_shared_trees(
    configs: list[SimpleNamespace], seed: int
) -> tuple[splits.TreeLimits, list[ForestView]]:
    """Plan the fewest and shallowest trees needed to represent every forest in ``configs`` as a view.

    A smaller forest is a prefix of a larger one, and a lower depth or higher minimum split only truncates a tree.
    The minimum leaf size changes which split is best, so each value needs its own trees, which share the same seeds.
    """
    indices_by_min_leaf = defaultdict(list)
    for index, config in enumerate(configs):
        if config.numTrees < 1 or config.minLeaf < 1:
            raise ValueError("A forest needs at least one tree and one row per leaf.")
        indices_by_min_leaf[config.minLeaf].append(index)
    all_limits, views, offset = [], {}, 0
    for min_leaf, indices in indices_by_min_leaf.items():
        num_trees = max(configs[index].numTrees for index in indices)
        limits = splits.TreeLimits(
            seed=splits.generate_random_streams(
                splitmix64(np.array([seed]).astype(np.uint64)), 0, num_trees
            )[0],
            max_depth=np.zeros(num_trees, dtype=int),
            min_split=np.full(num_trees, np.iinfo(int).max),
            min_leaf=np.full(num_trees, min_leaf),
        )
        for index in indices:
            config = configs[index]
            depth = UNLIMITED_DEPTH if config.maxDepth is None else config.maxDepth
            views[index], prefix = ForestView(
                offset, config.numTrees, depth, config.minSplit
            ), slice(config.numTrees)
            limits.max_depth[prefix] = np.maximum(limits.max_depth[prefix], depth)
            limits.min_split[prefix] = np.minimum(
                limits.min_split[prefix], config.minSplit
            )
        all_limits.append(limits)
        offset += num_trees
    return concat(all_limits), [views[index] for index in range(len(configs))]
