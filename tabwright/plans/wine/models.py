"""Individual tree ensemble models for wine quality, each with fixed hyperparameters."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.learners.adaboost import AdaBoost
from tabwright.learners.forest import ExtraTrees, RandomForest
from tabwright.learners.gradient_boosting import GradientBoosting
from tabwright.plans.wine import samples
from tabwright.plans.wine.samples import KEY, LABEL
from tabwright.sources.tables import read_table
from tabwright.tuning.comparison import Experiment


def wine_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's grade probabilities with a class-weighted random forest."""
    return _fit_and_score(
        spark,
        data_dir,
        RandomForest(numTrees=150, maxDepth=12, minLeaf=2, balanced=True),
    )


def wine_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's grade probabilities with class-weighted extremely randomised trees."""
    return _fit_and_score(
        spark, data_dir, ExtraTrees(numTrees=150, maxDepth=12, minLeaf=2, balanced=True)
    )


def wine_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's grade probabilities with gradient-boosted trees."""
    return _fit_and_score(
        spark, data_dir, GradientBoosting(numRounds=100, learningRate=0.05, maxDepth=2)
    )


def wine_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's weighted vote share per grade with AdaBoost decision stumps."""
    scored_df = _fit_and_score(
        spark, data_dir, AdaBoost(numRounds=100, learningRate=0.5)
    )
    return scored_df.withColumnRenamed("probabilities", "vote_shares")


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on the valid samples and return each round's stump, with thresholds in original feature units."""
    train_df, _ = samples.drop_singleton_grades(
        samples.filter_valid_samples(read_table(spark, data_dir, samples.TABLE))
    )
    numeric_cols = samples.infer_feature_roles(train_df).numeric
    classifier = AdaBoost(labelCol=LABEL, keyCol=KEY, numRounds=100, learningRate=0.5)
    return classifier.fit(
        train_df.withColumn("features", F.array(*numeric_cols))
    ).stump_table(spark, numeric_cols)


def _fit_and_score(
    spark: SparkSession, data_dir: str, classifier: Estimator
) -> DataFrame:
    """Fit on the training split and score both splits so that overfitting can be detected."""
    experiment = Experiment(
        samples.filter_valid_samples(
            read_table(spark, data_dir, samples.TABLE, spread=True)
        ),
        LABEL,
        KEY,
    )
    scored_df = experiment.fit(classifier).transform(experiment.rows)
    return scored_df.select(KEY, LABEL, "side", "predicted", "probabilities")
