"""Toxic passages by maximum-scoring segment search.

Every token that is typical of toxic documents has a positive log-odds score, estimated with an
informative Dirichlet prior (Monroe et al., 2008) so that rare tokens need more evidence. All
other tokens cost a little. A linear-time scan (Ruzzo and Tompa, 1999) then finds every
passage whose score no extension or cut improves. Every occurrence of a token counts. The best
score that chance gives in a clean document of the same length follows an extreme-value
distribution (Karlin and Altschul, 1990), which turns scores into E-values; a last regression
turns those into a probability.

Tokens are runs of letters and digits, without regard to the case of A to Z. Null counts as an
empty text. Texts without toxic tokens, empty ones too, all get the same low score. Repeated
rows get equal scores, other columns are ignored, and an empty table gives an empty result.
Without labels of both kinds all scores are 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowlens.llm.batches import NOT_ALPHANUMERIC, TextGroup, span_hashes, text_groups
from flowlens.llm.features import repeated, sample_by_hash
from flowlens.llm.linear import logistic_regression, sigmoid
from flowlens.llm.storage import carried, filtered, map_batches, table, with_fields, without, written

#: Labelled rows that tokens are weighed on, and others that scores are calibrated on, at most.
TRAINING_ROWS, CALIBRATION_ROWS = 40000, 20000
#: The prior weighs as much as this share of the training tokens.
PRIOR_SHARE = 0.1
#: A token scores its log-odds less so many standard errors, if that leaves at least MIN_SCORE.
ERRORS, MIN_SCORE = 2.0, 1.0
#: What every token without a positive score costs a passage.
GAP_COST = 0.3
#: Passages expected less often than this in a clean document are reported.
MAX_E_VALUE = 0.05
THRESHOLD = 0.3

PASSAGES = ArrayType(StructType().add("start", "long").add("end", "long").add("log_odds", "double")
                     .add("e_value", "double"))


@dataclass
class ToxicityModel:
    tokens: np.ndarray  # ascending hashes of the toxic tokens
    log_odds: np.ndarray
    decay: float = 1.0  # lambda and K of the extreme-value distribution
    scale: float = 1.0
    weights: tuple[float, ...] = (0.0, 0.0)
    intercept: float = 0.0


def maximal_segments(scores: np.ndarray, places: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first item, last item and score.

    ``scores`` are positive and stand at ascending ``places``; every other place costs
    ``GAP_COST``.
    """
    before = np.cumsum(scores) - scores - GAP_COST * (places - np.arange(len(places)))
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, lower
    for item, (low, score) in enumerate(zip(before.tolist(), scores.tolist())):
        high, first = low + score, item
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= high:
                break
            low, first = found[lower][0], found[lower][2]
            next_lower = found[lower][4]
            del found[lower:]
            lower = next_lower
        found.append((low, high, first, item, lower))
    return [(first, last, high - low) for low, high, first, last, _ in found]


def _passages(group: TextGroup, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple]]]:
    """Token counts, and each text's passages as first byte, end byte and score."""
    starts, ends, cuts = group.spans(NOT_ALPHANUMERIC)
    hashes = span_hashes(group.data, starts, ends, fold_case=True)
    out: list[list[tuple]] = [[] for _ in range(group.size)]
    if len(model.tokens):
        some = np.zeros(1 << 16, bool)  # a quick test that most tokens fail
        some[model.tokens >> np.uint64(48)] = True
        hits = np.flatnonzero(some[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(model.tokens, hashes[hits]), len(model.tokens) - 1)
        hits, at = (x[model.tokens[at] == hashes[hits]] for x in (hits, at))
        edges = np.searchsorted(hits, cuts)
        for text in np.flatnonzero(np.diff(edges)):
            own = slice(edges[text], edges[text + 1])
            base = group.offsets[text]
            for first, last, score in maximal_segments(model.log_odds[at[own]], hits[own] - cuts[text]):
                out[text].append((int(starts[hits[own][first]] - base), int(ends[hits[own][last]] - base), score))
    return np.diff(cuts), out


def _evidence(sizes: np.ndarray, passages: list[list[tuple]], model: ToxicityModel) -> np.ndarray:
    """Minus log E-value of each text's best passage, and of all significant ones together."""
    rows = np.zeros((len(sizes), 2))
    for text, found in enumerate(passages):
        if found:
            chance = math.log(model.scale * max(int(sizes[text]), 1))
            each = [min(30.0, max(0.0, model.decay * score - chance)) for _, _, score in found]
            rows[text] = max(each), math.log1p(sum(x for x in each if x > -math.log(MAX_E_VALUE)))
    return rows


def weigh_tokens(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Toxic tokens, their log-odds and their share of the clean documents' tokens.

    A document counts each of its tokens once, so that one repetitive text decides nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = batch.column("target").to_numpy()
            for group in text_groups(batch.column("text")):
                starts, ends, cuts = group.spans(NOT_ALPHANUMERIC)
                hashes = span_hashes(group.data, starts, ends, fold_case=True)
                text = np.repeat(np.arange(group.size), np.diff(cuts))
                once = ~repeated(hashes, text)[1]
                tokens, at = np.unique(hashes[once], return_inverse=True)
                toxic = np.bincount(at, target[group.first + text[once]], minlength=len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.view(np.int64)), pa.array(toxic),
                     pa.array(np.bincount(at, minlength=len(tokens)) - toxic)], ["token", "toxic", "clean"])

    joined = docs.join(F.broadcast(chosen), "doc_id").select("target", "text")
    counts = written(map_batches(joined, count, "token long, toxic double, clean double")
                     .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
                     "token-counts")
    toxic, clean = (x or 0.0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    size = PRIOR_SHARE * (toxic + clean)

    def odds(n: Column, total: float) -> Column:
        return F.log((n + prior) / (F.lit(total + size) - n - prior))

    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    significant = counts.select(
        "token", (odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean) - ERRORS * error).alias("log_odds"),
        ((F.col("clean") + prior) / (clean + size)).alias("share")
    ).where(F.col("log_odds") >= MIN_SCORE).toPandas()
    tokens = significant["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], significant["log_odds"].to_numpy()[order], significant["share"].to_numpy()[order]


def decay_rate(log_odds: np.ndarray, share: np.ndarray) -> float:
    """The lambda at which a clean document's tokens have E[exp(lambda * score)] = 1."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(np.minimum(middle * log_odds, 600))).sum() + (1 - share.sum()) * np.exp(-middle * GAP_COST)
        low, high = (low, middle) if mean > 1 else (middle, high)
    return low


def train(docs: DataFrame, labels: DataFrame, held_out: Column) -> ToxicityModel | None:
    """Learn from the labels (doc_id, toxic) of rows that are not held out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out).select(
        "doc_id", F.col("toxic").cast("double").alias("target"))
    third = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(3)) == 0
    tokens, log_odds, share = weigh_tokens(docs, sample_by_hash(usable.where(~third), TRAINING_ROWS))
    if not len(tokens):
        return None
    model = ToxicityModel(tokens, log_odds, decay_rate(log_odds, share))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                sizes, found = _passages(group, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("target").slice(group.first, group.size), pa.array(sizes),
                     pa.array([[score for _, _, score in x] for x in found], pa.list_(pa.float64()))],
                    ["target", "size", "scores"])

    chosen = F.broadcast(sample_by_hash(usable.where(third), CALIBRATION_ROWS))
    seen = map_batches(docs.join(chosen, "doc_id").select("target", "text"), best,
                       "target double, size long, scores array<double>").toPandas()
    if seen["target"].nunique() < 2:
        return None
    clean = seen[seen["target"] == 0]
    highest = np.array([max(x, default=0.0) for x in clean["scores"]])
    # Maximum likelihood of K for P(best score < x) = exp(-K * tokens * exp(-lambda * x)).
    model.scale = len(clean) / max(1.0, float((clean["size"] * np.exp(-model.decay * highest)).sum()))
    evidence = _evidence(seen["size"].to_numpy(), [[(0, 0, s) for s in x] for x in seen["scores"]], model)
    weights, model.intercept = logistic_regression(evidence, seen["target"].to_numpy(), penalty=1e-4)
    model.weights = tuple(weights)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` and the significant ``passages`` to every document.

    A passage has its byte positions in the UTF-8 text, its log-odds and its E-value.
    """
    docs = without(docs, "score", "passages")
    names = docs.columns

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                scores, reported = np.zeros(group.size), [[] for _ in range(group.size)]
                if model:
                    sizes, found = _passages(group, model)
                    scores = sigmoid(_evidence(sizes, found, model) @ np.array(model.weights) + model.intercept)
                    for text in (i for i, x in enumerate(found) if x):
                        for start, end, score in found[text]:
                            e_value = model.scale * int(sizes[text]) * math.exp(-model.decay * score)
                            if e_value <= MAX_E_VALUE:
                                reported[text].append({"start": start, "end": end, "log_odds": score, "e_value": e_value})
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                           ("log_odds", pa.float64()), ("e_value", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [*carried(batch, names, group.first, group.size), pa.array(scores), pa.array(reported, kind)],
                    [*names, "score", "passages"])

    return map_batches(docs, compute, with_fields(docs.schema, score="double", passages=PASSAGES))


def not_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    model = train(docs, labels, F.lit(False))
    return filtered(docs, lambda frame: toxicity(frame, model), f"score < {THRESHOLD}")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the labels is held out from training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return toxicity(docs.select("doc_id", "text"), train(docs, labels, held_out)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
