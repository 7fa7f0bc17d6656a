"""Train the random forest risk model: split, standardise, rebalance, tune, evaluate and save."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.preparation import build_preprocessor
from tabwright.features.scaling import Standardiser
from tabwright.functions.scores import predicted_class
from tabwright.functions.values import map_lookup, round_flag
from tabwright.learners.forest import RandomForest
from tabwright.operators import metrics, profile, quantiles, roc
from tabwright.operators.requests import CONTINUOUS, FLAG, deduplicate_requests
from tabwright.operators.sampling import TEST, TRAIN, Split, stratified_split
from tabwright.operators.smote import synthetic_rows
from tabwright.operators.validation import require_binary_flags
from tabwright.plans.risk import records, reporting
from tabwright.plans.risk.records import FEATURES, FLAGS, KEY, LABEL, ROLES
from tabwright.runtime.bounds import local_table
from tabwright.runtime.storage import materialise, unique_folder_path
from tabwright.runtime.threads import run_concurrently
from tabwright.sources.bundles import Bundle, save_bundle
from tabwright.sources.sinks import write_reports, write_table
from tabwright.sources.tables import read_input, read_table, table_path
from tabwright.tuning import search

NUM_FOLDS = 5

# Hyperparameter grid from which the random search samples its candidates.
SEARCH_SPACE = search.grid(
    numTrees=(50, 100, 200, 300),
    maxDepth=(None, 5, 10, 15),
    minSplit=(2, 5, 10),
    minLeaf=(1, 2, 4),
    criterion=("gini", "entropy"),
)
CANDIDATES = tuple(search.random_draw(SEARCH_SPACE, 20))

# Display name for each class label in the reports.
CLASS_DISPLAY_NAMES = {0: "Survival (0)", 1: "Death (1)"}

_HYPERPARAMETER_COLUMNS = ("trees", "max_depth", "min_split", "min_leaf", "criterion")
_EXAMPLE_KEY = "example_id"


def run_training(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    candidates: Sequence[dict] = CANDIDATES,
    display_names: Mapping[int, str] = CLASS_DISPLAY_NAMES,
) -> DataFrame:
    """Train on a table or CSV file and return a one-row summary of row counts, hyperparameters and metrics.

    Writes the model to ``bundle``, invalid records to ``rejected``, the ``outcome_report`` to
    ``test_report``, and the data profile, scaler statistics, search results, test metrics and feature
    importances to ``reports``. Folds are created after oversampling, so ``cv_f1`` is optimistic; the
    test set is never used for fitting.
    """
    column_types = records.COLUMN_TYPES
    input_df = read_input(
        spark,
        source,
        KEY,
        list(column_types),
        f"{output_dir}/overfull_lines",
        column_types,
        records.ALIASES,
    )
    rejected_df = input_df.withColumn("error", records.record_error()).filter(
        "error IS NOT NULL"
    )
    rejected_count, _, (split, train_df, test_df) = run_concurrently(
        spark,
        lambda: write_table(rejected_df, f"{output_dir}/rejected").count(),
        lambda: write_reports(
            _build_profile_reports(input_df.select(*column_types)),
            f"{output_dir}/reports",
        ),
        lambda: _train_test_split(records.filter_valid_records(input_df)),
    )

    preprocessor, examples = _prepare_training_data(train_df)
    require_binary_flags(examples, FLAGS)
    folds = search.prepared_folds(
        examples.select(_EXAMPLE_KEY, "features", LABEL), LABEL, _EXAMPLE_KEY, NUM_FOLDS
    )
    trials = search.cross_validate(
        _build_forest_family(candidates), folds, search.positive_f1
    )
    best_params = search.best_trial(trials).settings
    bundle = _fit_bundle(preprocessor, examples, best_params)
    save_bundle(spark, bundle, f"{output_dir}/bundle")

    scored_df = materialise(
        reporting.with_score(test_df, bundle).select(
            F.col(LABEL).alias("actual"), "score"
        )
    )
    counts = materialise(
        metrics.confusion_counts(scored_df, predicted=predicted_class(F.col("score")))
    )
    row_counts = rejected_count, split.rows(TRAIN), split.rows(TEST), examples.count()
    summary = _build_summary(
        row_counts,
        _build_trial_table(spark, trials, folds),
        counts,
        roc.roc_auc(scored_df).first().auc,
    )
    reports = {
        "learned_means": preprocessor.stages[0].statistics(spark),
        "search": _build_trial_table(spark, trials, folds),
        "summary": summary,
        "feature_importances": bundle.model.stages[-1]
        .importances(FEATURES)
        .orderBy("rank"),
        **metrics.class_reports(counts, split.labels, captions=display_names),
    }
    run_concurrently(
        spark,
        lambda: write_reports(reports, f"{output_dir}/reports"),
        lambda: write_table(
            outcome_report(counts, display_names), f"{output_dir}/test_report"
        ),
    )
    return summary


def outcome_report(
    counts: DataFrame, display_names: Mapping[int, str] = CLASS_DISPLAY_NAMES
) -> DataFrame:
    """Build the classification report with each class's display name, ``label`` and confusion matrix row."""
    prediction_aggs = [
        F.expr(f"sum(if(predicted = {label}, n, 0)) AS pred_{label}")
        for label in (0, 1)
    ]
    confusion_df = (
        metrics.confusion_matrix(counts, [0, 1])
        .groupBy(F.col("actual").cast("int").alias("label"))
        .agg(*prediction_aggs)
    )
    report = metrics.classification_report(counts, [0, 1], captions=display_names)
    joined = report.join(
        confusion_df.withColumn(
            "entry", map_lookup(F.col("label"), display_names, "string")
        ),
        "entry",
        "left",
    )
    return joined.select(
        "entry", "label", "support", "pred_0", "pred_1", "precision", "recall", "f1"
    )


def tune_with_cross_validation(
    df: DataFrame, bundle_path: str, candidates: Sequence[dict] = CANDIDATES
) -> DataFrame:
    """Cross-validate each candidate on the valid records, then refit the best on all of them and save it.

    Scaling and oversampling run within each fold to prevent validation data from leaking into training.
    """

    def preprocess_fold(
        train_df: DataFrame, validation_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        preprocessor, examples = _prepare_training_data(train_df)
        return examples.drop(*FEATURES), preprocessor.transform(validation_df).drop(
            *FEATURES
        )

    folds = search.prepared_folds(
        records.filter_valid_records(df), LABEL, KEY, NUM_FOLDS, preprocess_fold
    )
    trials = search.cross_validate(
        _build_forest_family(candidates), folds, search.positive_f1
    )
    train_with_fixed_params(df, search.best_trial(trials).settings, bundle_path)
    return _build_trial_table(df.sparkSession, trials, folds)


def train_with_fixed_params(df: DataFrame, params: dict, bundle_path: str) -> Bundle:
    """Fit and save a random forest with the given hyperparameters on all valid records, after oversampling."""
    bundle = _fit_bundle(
        *_prepare_training_data(records.filter_valid_records(df)), params
    )
    save_bundle(df.sparkSession, bundle, bundle_path)
    return bundle


def oversample_minority_class(scaled_df: DataFrame) -> DataFrame:
    """Balance the classes by adding synthetic SMOTE rows to the standardised training records.

    Interpolation produces fractional flag values, which have no clinical meaning, so they are rounded.
    """
    synthetic_df = synthetic_rows(scaled_df, LABEL, KEY, FEATURES).withColumns(
        {"synthetic": F.lit(True), **{name: round_flag(name) for name in FLAGS}}
    )
    return materialise(
        synthetic_df.unionByName(
            _mark_non_synthetic(scaled_df), allowMissingColumns=True
        )
    )


def risk_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the records, then tune, evaluate and save a forest fitted on balanced data; return a one-row summary."""
    return run_training(
        spark,
        table_path(data_dir, records.TABLE),
        unique_folder_path(spark, "risk-training"),
        CANDIDATES,
    )


def risk_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a new random forest and return its per-class test counts, precision, recall and F1, with averages."""
    output_dir = unique_folder_path(spark, "risk-training")
    run_training(
        spark,
        table_path(data_dir, records.TABLE),
        output_dir,
        CANDIDATES,
        CLASS_DISPLAY_NAMES,
    )
    return spark.read.parquet(f"{output_dir}/test_report")


def risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oversampled training rows and held-out test rows, both scaled with training set statistics."""
    _, train_df, test_df = _train_test_split(
        records.load_valid_records(spark, data_dir)
    )
    scaler = Standardiser(inputCols=ROLES.continuous).fit(train_df)
    balanced_df = oversample_minority_class(scaler.transform(train_df))
    require_binary_flags(balanced_df, FLAGS)
    scaled_test_df = _mark_non_synthetic(scaler.transform(test_df)).withColumn(
        "side", F.lit(TEST)
    )
    combined_df = balanced_df.withColumn("side", F.lit(TRAIN)).unionByName(
        scaled_test_df, allowMissingColumns=True
    )
    return combined_df.select(
        "synthetic",
        "row_no",
        "side",
        LABEL,
        "base_id",
        "neighbour_id",
        "gap",
        *FEATURES,
    )


def risk_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split only and score all valid records."""
    features_df = _with_unscaled_features(records.load_valid_records(spark, data_dir))
    split, train_df, _ = _train_test_split(features_df)
    forest = RandomForest(
        labelCol=LABEL, keyCol=KEY, numTrees=100, maxDepth=10, minLeaf=2
    ).fit(train_df)
    score = reporting.positive_share()
    return forest.transform(features_df).select(
        KEY,
        LABEL,
        split.side.alias("side"),
        score.alias("score"),
        predicted_class(score).alias("predicted"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and rank the clinical features by impurity-based importance."""
    features_df = _with_unscaled_features(records.load_valid_records(spark, data_dir))
    return (
        RandomForest(labelCol=LABEL, keyCol=KEY, numTrees=100, maxDepth=10)
        .fit(features_df)
        .importances(FEATURES)
    )


def risk_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 20 random forest candidates without data leakage, then refit and save the best."""
    return tune_with_cross_validation(
        records.load_valid_records(spark, data_dir),
        unique_folder_path(spark, "risk-bundle"),
        CANDIDATES,
    )


def risk_train_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then score the patient requests using only the saved bundle."""
    bundle_path = unique_folder_path(spark, "risk-bundle")
    train_with_fixed_params(
        read_table(spark, data_dir, records.TABLE),
        {"numTrees": 50, "maxDepth": 10},
        bundle_path,
    )
    requests = deduplicate_requests(read_table(spark, data_dir, reporting.REQUESTS))
    return reporting.risk_reports(
        requests, reporting.load_model(spark, bundle_path)
    ).selectExpr(
        "request_id",
        "error IS NULL AS valid",
        "score AS risk_score",
        "risk_group",
        "risk_band",
    )


def _train_test_split(valid_df: DataFrame) -> tuple[Split, DataFrame, DataFrame]:
    split = stratified_split(valid_df, LABEL, KEY, min_class_rows=1)
    return (
        split,
        valid_df.filter(split.side == TRAIN),
        valid_df.filter(split.side == TEST),
    )


def _mark_non_synthetic(scaled_df: DataFrame) -> DataFrame:
    return scaled_df.withColumnRenamed(KEY, "row_no").withColumn(
        "synthetic", F.lit(False)
    )


def _with_unscaled_features(valid_df: DataFrame) -> DataFrame:
    """Assemble the raw feature array. Trees are scale-invariant, so a standalone forest needs no scaling."""
    return valid_df.withColumn("features", F.array(*FEATURES))


def _prepare_training_data(train_df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Return the fitted preprocessor and the oversampled training rows with their feature vectors."""
    preprocessor = build_preprocessor(ROLES).fit(train_df)
    scaler, encoder = preprocessor.stages
    examples = encoder.transform(oversample_minority_class(scaler.transform(train_df)))
    return preprocessor, examples.withColumn(
        _EXAMPLE_KEY, F.xxhash64("synthetic", "row_no")
    )


def _build_forest_family(candidates: Sequence[dict]) -> search.Family:
    return search.Family(
        reporting.MODEL_NAME,
        RandomForest(labelCol=LABEL, keyCol=_EXAMPLE_KEY),
        candidates,
    )


def _fit_bundle(
    preprocessor: PipelineModel, examples: DataFrame, params: dict
) -> Bundle:
    forest = RandomForest(labelCol=LABEL, keyCol=_EXAMPLE_KEY, **params).fit(examples)
    if forest.settings.classes != [0, 1]:
        raise ValueError("A risk model needs usable records of both outcomes.")
    metadata = {
        "model_name": reporting.MODEL_NAME,
        "roles": {name: FLAG if name in FLAGS else CONTINUOUS for name in FEATURES},
        "settings": params,
    }
    return Bundle(PipelineModel([*preprocessor.stages, forest]), metadata)


def _build_profile_reports(df: DataFrame) -> dict[str, DataFrame]:
    return {
        "overview": profile.overview(df, FEATURES, [LABEL]),
        "missing_values": profile.missing_counts(df),
        "class_distribution": profile.class_distribution(df, [LABEL]).orderBy(
            "label_index"
        ),
        "imbalance": profile.imbalance_ratio(df, LABEL),
        "flag_values": profile.distinct_values(df, FLAGS).orderBy(
            "column_name", "value_index"
        ),
        "statistics": quantiles.describe(df, ROLES.continuous),
        "outliers": quantiles.iqr_outliers(df, ROLES.continuous).filter("outliers > 0"),
    }


def _build_trial_table(
    spark: SparkSession, trials: list[search.Trial], folds: list[search.Fold]
) -> DataFrame:
    validation_count = sum(fold.validation_rows for fold in folds)

    def build_row(trial: search.Trial) -> tuple:
        params = RandomForest(**trial.settings).settings
        param_values = (
            params.numTrees,
            params.maxDepth,
            params.minSplit,
            params.minLeaf,
            params.criterion,
        )
        return (
            trial.candidate_no,
            *param_values,
            validation_count,
            trial.fold_scores,
            trial.mean_score,
            trial.rank,
        )

    return local_table(
        spark,
        map(build_row, trials),
        "candidate_no int, trees int, max_depth int, min_split int, min_leaf int, criterion string,"
        " validated_rows bigint, fold_scores array<double>, mean_score double, rank int",
    )


def _build_summary(
    row_counts: tuple[int, ...], trials: DataFrame, counts: DataFrame, auc: float | None
) -> DataFrame:
    best_trial = (
        trials.filter("rank = 1").select(*_HYPERPARAMETER_COLUMNS, "mean_score").first()
    )
    test_metrics = metrics.binary_metrics(counts).select(
        *metrics.OUTCOMES, "accuracy", "f1", "sensitivity", "specificity"
    )
    return local_table(
        counts.sparkSession,
        [(*row_counts, *best_trial, *test_metrics.first(), auc)],
        "rejected_rows bigint, train_rows bigint, test_rows bigint, balanced_rows bigint,"
        " trees int, max_depth int, min_split int, min_leaf int, criterion string, cv_f1 double,"
        " tn bigint, fp bigint, fn bigint, tp bigint,"
        " accuracy double, f1 double, sensitivity double, specificity double, roc_auc double",
    )
