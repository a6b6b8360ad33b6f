"""Quality rules: fixed limits on length and repetition, then a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams, fitted on labelled
rows. Its output is calibrated to probabilities on labelled rows it has not seen and compared
with a fixed threshold. Every text is read whole, in Arrow batches.

Words are separated by ASCII white space. Null counts as an empty text, which has no words and
fails. Repeated rows get equal results, other columns are ignored, and an empty table gives an
empty result. Without labels of both kinds, only the fixed limits decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import WHITE_SPACE, TextGroup, span_hashes, text_groups
from flowlens.llm.features import (Words, feature_matrix, linear_scores, repeated, repeated_words,
                                   sample_by_hash, sampled_features)
from flowlens.llm.linear import logistic_regression, sigmoid
from flowlens.llm.storage import carried, filtered, map_batches, table, with_fields, without

#: Labelled rows that the classifier is fitted on, at most; a fifth of them calibrate it.
TRAINING_ROWS = 8000
#: Documents that are less likely than this to be good are rejected.
THRESHOLD = 0.3
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Log-odds are calibrated up to this size; beyond it, texts of extreme shape would set the scale.
LARGEST = 6.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = np.arange(256) == 10

#: Weights and intercept of the log-odds, then slope and offset of their calibration.
Classifier = tuple[np.ndarray, float, float, float]

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, kept boolean, quality double")


def duplicate_lines(group: TextGroup) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    starts, ends, cuts = group.spans(_NOT_NEWLINE)
    visible = np.zeros(len(group.data) + 1, np.int64)
    np.cumsum(~WHITE_SPACE[group.data], out=visible[1:])
    worded = visible[ends] > visible[starts]
    text = np.repeat(np.arange(group.size), np.diff(cuts))
    again = repeated(span_hashes(group.data, starts, ends), text)[1]
    return np.bincount(text[again & worded], minlength=group.size)


def train_classifier(docs: DataFrame, labels: DataFrame,
                     most: int = TRAINING_ROWS) -> Classifier | None:
    """Fit the classifier on four fifths of the chosen rows and calibrate it on the others."""
    chosen = sample_by_hash(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
                            .select("doc_id", F.col("quality").alias("target")), most)
    rows, target = sampled_features(docs, chosen, lambda group: feature_matrix(group, Words(group)))
    fit = np.arange(len(target)) % 5 > 0
    if any(len(np.unique(target[part])) < 2 for part in (fit, ~fit)):
        return None
    weights, intercept = logistic_regression(rows[fit], target[fit], penalty=1e-4)
    raw = np.clip(rows[~fit] @ weights + intercept, -LARGEST, LARGEST)
    slope, offset = logistic_regression(raw[:, None], target[~fit], penalty=1e-4)
    return weights, intercept, slope[0], offset


def probabilities(log_odds: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return sigmoid(np.clip(log_odds, -LARGEST, LARGEST) * slope + offset)


def judge(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Add statistics and verdict to every document; they replace columns of the same name."""
    results = [c.split()[0] for c in COLUMNS.split(", ")]
    docs = without(docs, *results)
    names = docs.columns

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                words = Words(group)
                bytes_of = group.offsets
                first_bytes = (group.data & 0xC0) != 0x80
                repeats = repeated_words(words, group.size)
                failed = (words.counts < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words.counts)
                quality = np.ones(group.size)
                if model:
                    weights, intercept, *calibration = model
                    quality = probabilities(linear_scores(group, weights, words) + intercept, *calibration)
                columns = [words.counts, group.sums(bytes_of, first_bytes & ~WHITE_SPACE[group.data]),
                           group.sums(bytes_of, _SYMBOL[group.data]), duplicate_lines(group), repeats,
                           failed, ~failed & (quality >= THRESHOLD), quality]
                yield pa.RecordBatch.from_arrays(
                    [*carried(batch, names, group.first, group.size), *map(pa.array, columns)],
                    [*names, *results])

    return map_batches(docs, compute, with_fields(docs.schema, **dict(c.split() for c in COLUMNS.split(", "))))


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    model = train_classifier(docs, labels)
    return filtered(docs, lambda frame: judge(frame, model), "kept")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents, and which of them pass the quality rules."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return judge(docs.select("doc_id", "text"), train_classifier(docs, labels)).drop("text")
