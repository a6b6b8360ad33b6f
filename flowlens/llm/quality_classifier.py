"""Quality classifier learned from good examples and unlabelled text only.

Positive-unlabelled learning: trusted positives and a sample of unlabelled web text, which holds
an unknown share of good text, the class prior. The prior is estimated first: over the range of
a preliminary score, good text cannot be a larger part of the unlabelled text than the ratio of
the two samples above any cut. Then a linear model minimises the non-negative unbiased risk
(Kiryo et al., 2017): the positives' share of the risk is subtracted from that of the unlabelled
text, and where the difference falls below zero, which only overfitting can cause, the step
goes back.

Null counts as an empty text and is scored like any other. Repeated rows get equal scores, other
columns are ignored, and an empty table gives an empty result. Without any trusted positive all
scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import TextGroup, text_groups
from flowlens.llm.features import (CHARACTERS, Words, feature_matrix, linear_scores, repeated,
                                   repeated_words, sample_by_hash, sampled_features)
from flowlens.llm.linear import Scaled, descend, logistic_regression, sigmoid
from flowlens.llm.storage import map_batches, table

#: Trusted positives and unlabelled texts that the model is fitted on, at most.
POSITIVES, UNLABELLED = 5000, 10000
THRESHOLD = 0.3
#: Share of good texts that is assumed where there are too few examples to estimate it.
UNKNOWN_PRIOR = 0.5


def shape(group: TextGroup) -> np.ndarray:
    """Length, word length and repetition of each text, between 0 and about 1."""
    words = Words(group)
    count = np.maximum(words.counts, 1)
    again = np.bincount(words.text[repeated(words.hashes, words.text)[1]], minlength=group.size)
    echo = np.zeros(len(words.hashes), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    return np.column_stack([
        np.log1p(words.counts) / 10, np.diff(group.offsets) / count / 20, again / count,
        np.bincount(words.text[echo], minlength=group.size) / count,
        repeated_words(words, group.size) / count])


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Largest share of positives that the unlabelled scores allow.

    The smallest ratio of the two samples above any cut, with a margin for chance that grows
    where few positives lie above the cut.
    """
    cuts = np.sort(positive)[:max(1, int(len(positive) * 0.95))]
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts, "left") / len(scores)
    margin = np.sqrt(np.log(40) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    ratio, share = above(unlabelled) / above(positive), above(positive)
    best = np.argmin(ratio + margin / share)
    return float(np.clip(ratio[best], 0.01, 0.99))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray,
                            penalty: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Weights, intercept and class prior of the non-negative risk's minimiser."""
    rows = np.vstack([positive, unlabelled])
    is_positive = np.arange(len(rows)) < len(positive)
    half = np.arange(len(rows)) % 2 == 0
    first, at = logistic_regression(rows[half], is_positive[half].astype(float), penalty=1e-2, steps=150)
    unseen = rows[~half] @ first + at
    good_scores, web_scores = unseen[is_positive[~half]], unseen[~is_positive[~half]]
    prior = class_prior(good_scores, web_scores) if len(good_scores) and len(web_scores) else UNKNOWN_PRIOR

    scaled = Scaled(rows)
    good, web = scaled.rows[:len(positive)], scaled.rows[len(positive):]

    def gradient(w: np.ndarray) -> np.ndarray:
        w32 = w.astype(np.float32)
        good_score, web_score = good @ w32, web @ w32
        # Logistic loss of calling a text bad is log(1 + exp(score)), its slope the sigmoid.
        as_bad = np.logaddexp(0, web_score).mean() - prior * np.logaddexp(0, good_score).mean()
        bad_slope = (sigmoid(web_score).astype(np.float32) @ web / len(web)
                     - prior * (sigmoid(good_score).astype(np.float32) @ good) / len(good))
        if as_bad < 0:
            return -bad_slope
        good_slope = -prior * (sigmoid(-good_score).astype(np.float32) @ good) / len(good)
        return good_slope + bad_slope + penalty * np.append(w[:-1], 0)

    start = np.append(np.zeros(rows.shape[1]), np.log(prior / (1 - prior)))
    return *scaled.weights(descend(gradient, start)), prior


def train(docs: DataFrame, positives: DataFrame, held_out: Column) -> tuple[np.ndarray, float, float] | None:
    """Fit on ``positives`` (doc_id) and on other texts whose labels are never looked at."""
    usable = F.col("doc_id").isNotNull() & ~held_out
    features = lambda group: np.hstack([feature_matrix(group), shape(group)])
    trusted = sample_by_hash(positives.where(usable).select("doc_id", F.lit(1).alias("target")), POSITIVES)
    # Another hash than the positives' so that the two samples are independent.
    web = docs.where(usable).select("doc_id", F.lit(0).alias("target")).orderBy(
        F.xxhash64(F.lit("unlabelled"), "doc_id"), "doc_id").limit(UNLABELLED)
    rows, target = sampled_features(docs, trusted.unionAll(web), features)
    if not target.any():
        return None
    return fit_positive_unlabelled(rows[target == 1], rows[target == 0])


def score(docs: DataFrame, model: tuple[np.ndarray, float, float] | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                scores = np.full(group.size, 0.5)
                if model:
                    weights, intercept, _ = model
                    scores = sigmoid(linear_scores(group, weights[:CHARACTERS])
                                     + shape(group) @ weights[CHARACTERS:] + intercept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(group.first, group.size), pa.array(scores)],
                    ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), compute,
                       "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out from training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, labels.where("quality = 1"), held_out)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
