"""Toxicity scoring with a classifier chain: one logistic regression per category, fed the earlier models' probabilities.

Later models must learn how reliable earlier ones are on unseen texts, so they are trained on
out-of-fold probabilities. Feature selection also excludes the held-out fold to avoid leakage.
Features are words and word prefixes, which act as language-independent stems. Each feature has
several frequency levels, since a stem that is harmless once may be toxic when it occurs often.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import SizeLimitError
from tabwright.functions.values import column
from tabwright.learners import descent
from tabwright.llm.support.exchange import MESSAGE_SCHEMA, Exchange
from tabwright.llm.support.frames import (
    IntermediateTables,
    hash_sample,
    configure_executors,
    text_or_empty,
)
from tabwright.llm.support.keys import (
    HashIndex,
    groups,
    lengths_to_offsets,
    concat_ranges,
    spread,
    sum_by,
    sum_chunks,
)
from tabwright.llm.support.words import NON_ALPHANUMERIC, Words
from tabwright.runtime import bounds
from tabwright.runtime.arrays import run_lengths, run_starts, to_lists

SAMPLE_ROWS = 20_000

# Common English insults. Used only to assign toxic examples to subtypes, never to score a text.
INSULTS = tuple(
    "bastard clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic scum "
    "stupid trash ugly useless worthless".split()
)

_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
# Thresholds for each frequency level: (minimum occurrences, minimum fraction of the text's words).
_FREQUENCY_LEVELS = ((1, 0.0), (2, 0.005), (2, 0.01))
# Critical value of the likelihood-ratio statistic at p = 0.0001.
_LEAST_EVIDENCE = 15.1
_TRIAL_WEIGHTS = (1.0, 4.0, 8.0)
_MAX_ITERATIONS = 200
# Minimum true positive count, recall and precision for a feature to count as a strong indicator.
_SURE_TEXTS = 10
_SURE_SHARE = 0.1
_SURE_PRECISION = 0.98


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    Row c of ``weights`` holds the coefficients for the frequency levels of ``features``, the bias,
    the text length and the categories before c, in that order.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add a struct column with each category's probability for the whole text, without a shuffle.

        Null texts and texts with no words score 0. Rows are scored independently, so duplicate rows and empty
        DataFrames pass through. An existing ``output`` column is replaced; all other columns are preserved.
        """
        probs = self._column(docs, text_col)
        return docs.withColumn(
            output,
            F.struct(*[probs[i].alias(name) for i, name in enumerate(self.categories)]),
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the unmodified rows whose probability for the last category is below ``threshold``."""
        return docs.filter(F.element_at(self._column(docs, text_col), -1) < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        present, n_words = _encode_feature_levels(texts, self.features)
        design = _Design.of(present, n_words, len(self.features))
        probs = np.zeros((len(texts), len(self.categories)))
        for category, weights in enumerate(self.weights):
            probs[:, category] = _sigmoid(design.with_columns(probs).margins(weights))
        return probs * (n_words > 0)[:, None]

    def _column(self, docs: DataFrame, text_col: str) -> Column:
        configure_executors(docs.sparkSession)

        @F.arrow_udf("array<double>")
        def chain_probabilities(texts: pa.Array) -> pa.Array:
            return to_lists(self.probabilities(texts))

        return chain_probabilities(text_or_empty(text_col))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    rows: int = SAMPLE_ROWS,
    key: str = "doc_id",
) -> DataFrame:
    """Return ``text`` and ``categories`` for a hash sample of at most ``rows`` keys whose labels are all 0 or 1."""
    flags = [column(name).cast("int") for name in categories]
    valid_df = labels.filter(
        F.forall(F.array(*flags), lambda flag: flag.isin(0, 1))
        & column(key).isNotNull()
    )
    merged_df = valid_df.groupBy(column(key)).agg(
        *[F.max(flag).alias(name) for flag, name in zip(flags, categories)]
    )
    sample_df = hash_sample(merged_df, key, rows, merged_df.count())
    return docs.select(column(key), "text").join(F.broadcast(sample_df), key).drop(key)


def with_toxicity_subtypes(
    examples: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Split the ``toxic`` label into ``insult`` if the text contains a word from ``insults``, else ``veiled``."""
    words = F.split(F.lower(text_or_empty("text")), r"[^\p{L}]+")
    is_insult = (
        (F.col("toxic") == 1) & F.arrays_overlap(words, F.lit(list(insults)))
    ).cast("int")
    return examples.withColumn("insult", is_insult).withColumn(
        "veiled", F.col("toxic") - F.col("insult")
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    features_per_model: int = 300,
    penalty: float = 0.02,
    most_rows: int = SAMPLE_ROWS,
) -> ToxicityChain:
    """Fit a chain in ``categories`` order on at most ``most_rows`` distinct texts from ``sample_labelled_docs``.

    Feature counting and selection run on the executors; only the selected features are collected to
    the driver for fitting. Duplicate texts are merged by taking the maximum of each label, and rows
    with a null label are ignored. With no examples, or no positive ones, nothing is classified as toxic.
    """
    spark = examples.sparkSession
    configure_executors(spark)
    label_bitmask = sum(
        F.shiftleft((column(name) > 0).cast("long"), i)
        for i, name in enumerate(categories)
    )
    train_df = examples.select(
        text_or_empty("text").alias("text"), label_bitmask.alias("pattern")
    )
    train_df = (
        train_df.groupBy("text").agg(F.bit_or("pattern").alias("pattern")).dropna()
    )
    # A cell id encodes a (label bitmask, fold) pair.
    cell_id = F.col("pattern") * n_folds + F.pmod(F.xxhash64("text"), F.lit(n_folds))
    train_df = IntermediateTables(spark, "toxicity").store(
        train_df.select("text", cell_id.alias("cell")), "examples"
    )
    cell_stats = (
        train_df.groupBy("cell")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .orderBy("cell")
    )
    cell_stats = np.array(
        bounds.collect_bounded(cell_stats, most_rows, "label patterns"), np.int64
    ).reshape(-1, 3)
    if cell_stats[:, 1].sum() > most_rows:
        raise SizeLimitError(
            f"Expected at most {most_rows} labelled texts, but there are more."
        )

    selected = _select_features(
        train_df, cell_stats, len(categories), n_folds, features_per_model
    )
    features = np.unique(selected["feature"])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present, n_words = _encode_feature_levels(batch["text"], features)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "cell": batch["cell"],
                    "words": n_words,
                    "present": present,
                }
            )

    schema = "draw long, cell long, words long, present array<int>"
    sample = (
        train_df.withColumn("draw", F.xxhash64("text"))
        .mapInArrow(encode_batches, schema)
        .toArrow()
        .sort_by("draw")
    )
    design = _Design.of(
        sample["present"].combine_chunks(), sample["words"].to_numpy(), len(features)
    )
    label_bitmasks, fold_ids = np.divmod(sample["cell"].to_numpy(), n_folds)

    oof_probs = np.zeros((len(fold_ids), len(categories)))
    weights = []
    for category in range(len(categories)):
        inputs = design.with_columns(oof_probs)
        labels = label_bitmasks >> category & 1
        # Fold n_folds is empty, so holding it out trains the final model on all rows.
        for held_out in range(
            0 if category < len(categories) - 1 else n_folds, n_folds + 1
        ):
            in_model = np.isin(
                features,
                selected["feature"][
                    selected["model"] == category * (n_folds + 1) + held_out
                ],
            )
            model = _fit_forward_selection(
                inputs.only(in_model.repeat(len(_FREQUENCY_LEVELS))),
                labels,
                fold_ids != held_out,
                penalty,
            )
            oof_probs[fold_ids == held_out, category] = _sigmoid(inputs.margins(model))[
                fold_ids == held_out
            ]
        weights.append(model)
    sparse_weights, dense_weights = np.split(np.array(weights), [design.width], axis=1)
    is_active = sparse_weights.reshape(len(categories), -1, len(_FREQUENCY_LEVELS)).any(
        axis=(0, 2)
    )
    weights = np.hstack(
        [sparse_weights[:, is_active.repeat(len(_FREQUENCY_LEVELS))], dense_weights]
    )
    return ToxicityChain(tuple(categories), features[is_active], weights)


class _Design(NamedTuple):
    """Design matrix of ``width`` sparse binary columns, set at (``row``, ``feature``), then the ``dense`` columns."""

    row: np.ndarray
    feature: np.ndarray
    width: int
    dense: np.ndarray

    @staticmethod
    def of(present: pa.ListArray, n_words: np.ndarray, features: int) -> "_Design":
        width = features * len(_FREQUENCY_LEVELS)
        dense = np.column_stack([np.ones(len(n_words)), np.log1p(n_words) / 10])
        return _Design(
            present.value_parent_indices().to_numpy(),
            present.flatten().to_numpy(),
            width,
            dense,
        )

    def with_columns(self, extra_columns: np.ndarray) -> "_Design":
        return self._replace(dense=np.hstack([self.dense, extra_columns]))

    def only(self, feature_mask: np.ndarray) -> "_Design":
        entry_mask = feature_mask[self.feature]
        return self._replace(row=self.row[entry_mask], feature=self.feature[entry_mask])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.row, weights[self.feature], len(self.dense))
            + self.dense @ weights[self.width :]
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.append(
            np.bincount(self.feature, row_weights[self.row], self.width),
            row_weights @ self.dense**power,
        )


class _LogLoss:
    """Objective for ``LBFGSOptimiser``: the log loss of one model plus an L2 penalty centred on ``prior``."""

    def __init__(
        self,
        design: _Design,
        labels: np.ndarray,
        train_mask: np.ndarray,
        penalty: float,
        prior: np.ndarray,
    ):
        self.design = design
        self.labels = labels
        self.used = train_mask
        self.penalty = penalty
        self.state = np.zeros(
            (1, descent.NUM_STATE_VECTORS, design.width + design.dense.shape[1])
        )
        # Regularise the bias towards "not toxic", making that the default when there are no examples.
        self.prior = np.concatenate(
            [prior, [-3.0], np.zeros(design.dense.shape[1] - 1)]
        )
        self.state[0, descent.POINT] = self.prior

    def measure(self, step: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        point = descent.trial_point(self.state, step)[0]
        margins = self.design.margins(point)
        prior_delta = point - self.prior
        probs = _sigmoid(margins)
        gradient = (
            self.design.column_sums(self.used * (probs - self.labels))
            + self.penalty * prior_delta
        )
        hessian_diag = (
            self.design.column_sums(self.used * probs * (1 - probs), power=2)
            + self.penalty
        )
        self.trial = point[None], gradient[None], hessian_diag[None]
        loss = (
            self.used @ _log_losses(margins, self.labels)
            + self.penalty * (prior_delta @ prior_delta) / 2
        )
        return np.array([loss]), np.zeros(1, np.int64)

    def accept(self, _: np.ndarray, accepted: np.ndarray) -> np.ndarray:
        if accepted[0]:
            self.state = descent.update_state(self.state, *self.trial)
        return descent.compute_dot_products(self.state)


def _fit_forward_selection(
    design: _Design, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily add features while they significantly improve the likelihood, then refit them jointly.

    A word and its prefixes are highly correlated. Fitting all of them would split the weight between
    them, and a text containing only one would go undetected.
    """
    row_idx = design.row[train_mask[design.row]]
    feature_idx = design.feature[train_mask[design.row]]
    prior = _compute_prior_weights(
        design._replace(row=row_idx, feature=feature_idx), labels * train_mask
    )
    selected = prior > 0
    while True:
        weights = _fit(
            _LogLoss(design.only(selected), labels, train_mask, penalty, prior)
        )
        margins, previous_count = design.margins(weights), selected.sum()
        while design.width:
            gains = [
                _log_losses(margins, labels) - _log_losses(margins + weight, labels)
                for weight in _TRIAL_WEIGHTS
            ]
            scores = (
                2
                * np.array(
                    [
                        np.bincount(feature_idx, gain[row_idx], design.width)
                        for gain in gains
                    ]
                )
                * ~selected
            )
            best_trial, best_feature = np.unravel_index(scores.argmax(), scores.shape)
            if scores[best_trial, best_feature] < _LEAST_EVIDENCE:
                break
            selected[best_feature] = True
            margins[row_idx[feature_idx == best_feature]] += _TRIAL_WEIGHTS[best_trial]
        if selected.sum() == previous_count:
            return weights


def _compute_prior_weights(design: _Design, labels: np.ndarray) -> np.ndarray:
    """Compute prior weights that let each frequent, high-precision feature flag a text on its own.

    Abusive words tend to co-occur, so the likelihood alone would treat any one of them as redundant.
    A feature that almost always occurs with one particular other feature is a variant of it and gets no prior.
    """
    doc_freq, pos_freq = (
        np.bincount(design.feature, weights, design.width)
        for weights in (None, labels[design.row])
    )
    is_strong = (pos_freq >= max(_SURE_TEXTS, _SURE_SHARE * labels.sum())) & (
        pos_freq >= _SURE_PRECISION * doc_freq
    )
    prior = np.zeros(design.width)
    while is_strong.any():
        best = (pos_freq * is_strong).argmax()
        prior[best] = np.log(
            len(labels) * pos_freq[best] / (doc_freq[best] - pos_freq[best] + 0.5)
        )
        co_occurs = np.isin(design.row, design.row[design.feature == best])
        is_strong &= (
            np.bincount(design.feature, co_occurs, design.width)
            < _SURE_PRECISION * doc_freq
        )
    return prior


def _fit(loss: _LogLoss) -> np.ndarray:
    optimiser = descent.LBFGSOptimiser(loss, 1)
    for _ in range(_MAX_ITERATIONS):
        optimiser.step(np.ones(1, bool))
        if optimiser.squared_gradient[0] < 1e-3:
            break
    return loss.state[0, descent.POINT]


def _select_features(
    rows: DataFrame,
    cell_stats: np.ndarray,
    n_categories: int,
    n_folds: int,
    max_features: int,
) -> dict[str, np.ndarray]:
    """Select each model's top positive-class features by G statistic, as ``model`` and ``feature`` arrays.

    Each category has one model per held-out fold, plus one trained on all folds.
    """
    label_bitmasks, fold_ids = np.divmod(cell_stats[:, 0], n_folds)
    train_mask = np.tile(
        fold_ids[:, None] != np.arange(n_folds + 1), n_categories
    ).astype(float)
    pos_mask = train_mask * np.repeat(
        label_bitmasks[:, None] >> np.arange(n_categories) & 1, n_folds + 1, axis=1
    )
    exchange = Exchange.between(
        bounds.task_count(
            rows.sparkSession, int(cell_stats[:, 2].sum()) // 4, bounds.ROWS_PER_TASK
        )
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_idx = np.searchsorted(cell_stats[:, 0], batch["cell"].to_numpy())
            text_idx, word_idx, word_features, _ = _extract_word_features(batch["text"])
            text_idx, word_idx, _ = _count_pairs(text_idx, word_idx)
            for keys in word_features.T:
                group_ids, unique_idx = groups(keys)
                row_idx, feature_idx, _ = _count_pairs(text_idx, group_ids[word_idx])
                counts = sum_by(
                    np.stack(
                        [
                            keys[unique_idx][feature_idx],
                            cell_idx[row_idx],
                            np.ones_like(row_idx),
                        ]
                    ),
                    keys=2,
                )
                counts = counts[:, counts[0] != 0]
                yield exchange.send(spread(counts[0], exchange.shards), counts)

    def score_features(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        keys, cell_idx, counts = sum_chunks(chunks, columns=3, keys=2)
        group_ids, unique_idx = groups(keys)
        for model in range(train_mask.shape[1]):
            pos_freq, doc_freq = (
                np.bincount(group_ids, counts * mask[cell_idx, model])
                for mask in (pos_mask, train_mask)
            )
            scores = _g_statistic(
                pos_freq,
                doc_freq,
                cell_stats[:, 1] @ pos_mask[:, model],
                cell_stats[:, 1] @ train_mask[:, model],
            )
            scored = pa.record_batch(
                {
                    "model": np.full(len(unique_idx), model),
                    "feature": keys[unique_idx],
                    "evidence": scores,
                }
            )
            yield scored.filter(scores >= _LEAST_EVIDENCE)

    significant_df = exchange.receive(
        rows.mapInArrow(count_features, MESSAGE_SCHEMA),
        score_features,
        "model long, feature long, evidence double",
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("evidence"), "feature")
    )
    selected = (
        significant_df.withColumn("place", rank)
        .filter(F.col("place") <= max_features)
        .toArrow()
    )
    return {name: selected[name].to_numpy() for name in ("model", "feature")}


def _g_statistic(
    pos_freq: np.ndarray, doc_freq: np.ndarray, n_pos: float, texts: float
) -> np.ndarray:
    """Return each feature's G statistic against the label, or 0 unless it is more frequent in positives."""

    def entropy_terms(*counts) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    joint = entropy_terms(
        pos_freq,
        doc_freq - pos_freq,
        n_pos - pos_freq,
        texts - n_pos - doc_freq + pos_freq,
        texts,
    )
    marginal = entropy_terms(doc_freq, texts - doc_freq, n_pos, texts - n_pos)
    return 2 * (joint - marginal) * (pos_freq * texts > doc_freq * n_pos)


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise ``texts`` and extract word and prefix features.

    Returns each token's text index, each token's vocabulary index, the feature keys of each
    vocabulary entry (0 if absent), and each text's word count.
    """
    words = Words.split(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    hashes = words.hashes()
    word_idx, unique_idx = groups(hashes)
    starts = words.starts[unique_idx]
    lengths = words.lengths[unique_idx]
    prefixes = [
        words.leading_bytes(starts, np.array(size)) * (lengths >= size)
        for size in _PREFIX_BYTES
    ]
    return (
        words.text_numbers(),
        word_idx,
        np.column_stack([hashes[unique_idx], *prefixes]),
        words.counts(),
    )


def _encode_feature_levels(
    texts: pa.Array, features: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's active frequency levels of ``features`` as column indices, and its word count."""
    text_idx, word_idx, word_features, n_words = _extract_word_features(texts)
    matches = HashIndex(features).of(word_features.ravel()).reshape(word_features.shape)
    match_counts = (matches >= 0).sum(axis=1)
    feature_idx = matches[matches >= 0][
        concat_ranges(
            lengths_to_offsets(match_counts)[word_idx], match_counts[word_idx]
        )
    ]
    text_idx, feature_idx, freq = _count_pairs(
        np.repeat(text_idx, match_counts[word_idx]), feature_idx
    )
    level_masks = [
        (freq >= min_count) & (freq >= min_frac * n_words[text_idx])
        for min_count, min_frac in _FREQUENCY_LEVELS
    ]
    pair_idx, level = np.nonzero(np.column_stack(level_masks))
    columns = (feature_idx[pair_idx] * len(_FREQUENCY_LEVELS) + level).astype(np.int32)
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(text_idx[pair_idx], np.arange(len(texts) + 1)), columns
        ),
        n_words,
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts."""
    pairs = np.sort(first << 32 | second)
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        run_lengths(starts, len(pairs)),
    )


def _log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margins) - labels * margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
