"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic texts, but there are no confirmed negatives. Given the class prior, the risk
on negatives can still be estimated: it is the risk on unlabelled texts minus the contribution of
the positives among them. A model can overfit by driving that estimate below zero, so it is clamped
at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The features are words and their prefixes, which cover inflected forms. The model is linear in each
feature's rate and in a presence indicator, which is not diluted by text length. Weights are
non-negative, so benign words cannot offset toxic ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    sqrt,
    xxhash64,
)

from clickmill.llm import arrays
from clickmill.llm.frames import unwrap_rows, wrap_rows
from clickmill.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    WordBuffer,
    iter_text_chunks,
    sliding_uint64,
)
from clickmill.operators.frames import with_columns_once
from clickmill.scratch import checkpoint

_STEM_BYTES = (4, 5, 6, 7, 8)

# A rate is the number of occurrences per 200 words, capped at 3. Text length is smoothed by adding
# 100 words, so that a single word doesn't dominate the score of a very short text.
_PER_WORDS = 200
_GREATEST_RATE = 3
_ADDED_WORDS = 100


@dataclass(frozen=True)
class Training:
    """Sampling limits and hyperparameters for training.

    At most ``max_toxic`` toxic and ``max_unlabelled`` unlabelled documents are sampled, by a hash
    of their ids and ``seed``. Spark selects the ``max_features`` most discriminative features, and
    only those are collected. ``sparsity`` and ``shrinkage`` are the L1 and L2 penalties, in units
    of per-document loss. Each step masks a ``dropout`` fraction of the feature values, so that the
    model learns to predict from fewer of them.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 40_000
    max_features: int = 512
    sparsity: float = 0.05
    shrinkage: float = 0.02
    dropout: float = 0.2
    steps: int = 400
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``features``, their ``weights`` for rate and presence, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the toxicity score of the whole ``text``, from 0 to 1. Null counts as empty."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            rows, columns, values = _to_sparse_entries(
                _selected_feature_rates(texts, self.features)
            )
            weighted_sums = np.bincount(
                rows, self.weights.ravel()[columns] * values, len(texts)
            )
            return pa.array(_sigmoid(weighted_sums + self.bias))

        return score(text.cast("string"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the ``score`` of each ``text``, and ``predicted``: 1 if score >= ``threshold``, else 0.

    Existing columns with these names are replaced. Each row is scored on its text alone; the score
    of a null or empty text depends only on the model's bias.
    """
    wrapped = wrap_rows(docs, text=col("text"))
    scored = with_columns_once(wrapped, {"score": model.score(col("text"))})
    return unwrap_rows(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def train_toxicity(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, config: Training = Training()
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text), given the ``doc_id`` of known toxic documents.

    ``prior`` is the fraction of all documents that are toxic. Rows with a null id are not sampled,
    and duplicate ids are resolved by keeping the maximum text. If ``docs`` has no toxic examples,
    the returned model scores every text at the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sample = checkpoint(_sample_training_docs(docs, toxic_ids, config))
    n_toxic, n_unlabelled = sample.agg(
        count_if("toxic"), count_if("unlabelled")
    ).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty((0, 2)), _logit(prior))
    features = _select_top_features(
        sample, n_toxic, n_unlabelled, prior, config.max_features
    )

    @arrow_udf("array<struct<feature: bigint, rate: double>>")
    def extract_rates(texts: pa.Array) -> pa.Array:
        return _selected_feature_rates(texts, features)

    examples = sample.select(
        "doc_id", "toxic", "unlabelled", extract_rates("text").alias("rates")
    )
    params = _minimise_risk(
        examples.toArrow().sort_by("doc_id"), 2 * len(features), prior, config
    )
    weights = params[:-1].reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(features[is_nonzero], weights[is_nonzero], float(params[-1]))


def _sample_training_docs(
    docs: DataFrame, toxic_ids: DataFrame, config: Training
) -> DataFrame:
    """Sample the training texts. A document may be sampled as both ``toxic`` and ``unlabelled``."""

    def sample_ids(ids: DataFrame, count: int, is_toxic: bool) -> DataFrame:
        sampled = ids.orderBy(xxhash64(lit(config.seed), "doc_id")).limit(count)
        return sampled.select("doc_id", lit(is_toxic).alias("toxic"))

    ids = docs.select("doc_id").dropna().distinct()
    positive_ids = ids.join(
        toxic_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = sample_ids(positive_ids, config.max_toxic, True)
    sampled = sampled.union(sample_ids(ids, config.max_unlabelled, False))
    texts = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id").agg(
        F.max("text").alias("text"),
        F.max("toxic").alias("toxic"),
        F.max(~col("toxic")).alias("unlabelled"),
    )


def _extract_feature_rates(
    texts: TextBuffer, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the hashed features (``vocab`` if given) and arrays of text, feature and rate."""
    words = WordBuffer(texts, ALPHANUMERIC)
    text_idx = arrays.parent_indices(words.offsets)
    prefixes = sliding_uint64(words.data)[words.starts]
    rows, hashes = [text_idx], [words.hashes()]
    for prefix_len in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > prefix_len)
        rows.append(text_idx[longer_words])
        hashes.append(
            ~arrays.mix64(prefixes[longer_words] << np.uint64(64 - 8 * prefix_len))
        )
    rows = np.concatenate(rows)
    hashes = np.concatenate(hashes).view(np.int64)

    features = arrays.distinct(hashes) if vocab is None else vocab
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        rows[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(pairs, 2**32)
    rates = counts * _PER_WORDS / (np.diff(words.offsets)[rows] + _ADDED_WORDS)
    return features, rows, columns, np.minimum(rates, _GREATEST_RATE)


def _selected_feature_rates(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    """Return, for each text, the index and rate of each of the ``features`` it contains."""
    rate_lists = []
    for chunk in iter_text_chunks(texts):
        _, rows, columns, rates = _extract_feature_rates(chunk, features)
        entries = pa.record_batch({"feature": columns, "rate": rates}).to_struct_array()
        rate_lists.append(arrays.build_list_array(rows, entries, chunk.count))
    return pa.concat_arrays(rate_lists)


def _to_sparse_entries(
    rate_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ``_selected_feature_rates`` output to sparse (row, column, value) arrays.

    Each feature has two columns: rate and presence.
    """
    feature_idx, rates = (field.to_numpy() for field in rate_lists.flatten().flatten())
    rows = np.repeat(np.arange(len(rate_lists)), rate_lists.value_lengths())
    values = np.append(rates, np.ones(len(rates)))
    return np.tile(rows, 2), np.append(2 * feature_idx, 2 * feature_idx + 1), values


def _sum_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk sums of each feature's rates over the toxic and the unlabelled texts."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], 2 * 2**20):
            features, rows, columns, rates = _extract_feature_rates(chunk)
            # Round to multiples of a power of two so that the sums are order-independent.
            rates = np.round(rates * 1024) / 1024
            sums = {
                label: np.bincount(
                    columns, rates * batch[label].to_numpy(zero_copy_only=False)[rows]
                )
                for label in ("toxic", "unlabelled")
            }
            if len(features):
                yield pa.record_batch({"feature": features, **sums})
            batch = batch[chunk.count :]


def _select_top_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float, count: int
) -> np.ndarray:
    """Select up to ``count`` features most significantly over-represented in toxic texts."""
    partial_sums = sample.mapInArrow(
        _sum_rates, "feature bigint, toxic double, unlabelled double"
    )
    totals = (
        partial_sums.groupBy("feature")
        .sum("toxic", "unlabelled")
        .toDF("feature", "toxic", "other")
    )
    toxic, unlabelled = col("toxic"), col("other")
    precision = prior * (toxic / n_toxic) / ((unlabelled + 1) / n_unlabelled)
    expected = (toxic + unlabelled) * n_toxic / (n_toxic + n_unlabelled)
    pearson_residual = (toxic - expected) / sqrt(expected)
    candidates = totals.filter((toxic > 1) & (precision > min(0.5, 4 * prior)))
    top_features = candidates.orderBy(pearson_residual.desc(), "feature").limit(count)
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _minimise_risk(
    examples: pa.Table, n_weights: int, prior: float, config: Training
) -> np.ndarray:
    """Minimise the non-negative sigmoid risk with Adam and return the weights, bias last."""
    rows, columns, values = _to_sparse_entries(examples["rates"].combine_chunks())
    toxic = examples["toxic"].to_numpy()
    unlabelled = examples["unlabelled"].to_numpy()
    pos_weights = prior * toxic / toxic.sum()
    neg_weights = unlabelled / unlabelled.sum() - pos_weights
    rng = np.random.default_rng(config.seed)

    weights = np.append(np.zeros(n_weights), _logit(prior))
    moment1 = np.zeros(n_weights + 1)
    moment2 = np.zeros(n_weights + 1)
    for step in range(1, config.steps + 1):
        masked_values = values * (rng.random(len(values)) >= config.dropout)
        scores = _sigmoid(
            np.bincount(rows, weights[columns] * masked_values, len(toxic))
            + weights[-1]
        )
        # The risk is pos_weights @ (1 - scores) + max(0, neg_weights @ scores).
        include_neg_risk = neg_weights @ scores >= 0
        margin_grads = (
            (include_neg_risk * neg_weights - pos_weights) * scores * (1 - scores)
        )
        penalty = (
            config.sparsity + config.shrinkage * weights[:-1]
        ) * pos_weights.max()
        weight_grads = (
            np.bincount(columns, margin_grads[rows] * masked_values, n_weights)
            + penalty
        )
        gradient = np.append(weight_grads, margin_grads.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights -= config.learning_rate * (1 - (step - 1) / config.steps) * update
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
