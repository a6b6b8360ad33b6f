"""Text features for linear classifiers: hashed n-grams and repetition counts.

Character n-grams are taken over the UTF-8 bytes of a text. Every kind of n-gram has its own
range of buckets and is averaged over its own number of occurrences, so long and short texts
are comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import WHITE_SPACE, TextGroup, mixed, span_hashes, text_groups
from flowlens.llm.storage import map_batches

#: Buckets of hashed character pairs, character triples, words and word pairs, as powers of two.
HASH_BITS = 9
REPEAT_WINDOW = 5
_FACTORS = mixed(np.arange(1, REPEAT_WINDOW + 1, dtype=np.uint64)) | np.uint64(1)

CHARACTERS = 256 + 2 * (1 << HASH_BITS)
WORDS = 2 * (1 << HASH_BITS)


class Words:
    """Words of a text group, split at ASCII white space."""

    def __init__(self, group: TextGroup):
        self.starts, self.ends, self.cuts = group.spans(WHITE_SPACE)
        self.hashes = span_hashes(group.data, self.starts, self.ends)
        self.counts = np.diff(self.cuts)
        self.text = np.repeat(np.arange(group.size), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words in one text, and the first word of each."""
        if len(self.hashes) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        size = len(self.hashes) - width + 1
        first = np.flatnonzero(self.text[:size] == self.text[width - 1:])
        hashes = sum(self.hashes[first + k] * _FACTORS[k] for k in range(width))
        return mixed(hashes), first


def repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur at least twice in their text, and which repeat an earlier one."""
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Per text, the words inside five-word windows that occur at least twice in it."""
    hashes, first = words.windows(REPEAT_WINDOW)
    begins = first[repeated(hashes, words.text[first])[0]]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(REPEAT_WINDOW):
        covered[begins + k] = True
    return np.bincount(words.text[covered], minlength=size)


def _items(group: TextGroup, words: Words | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each kind of n-gram: its buckets, and where those of each text begin and end."""
    data, begin, end = group.data, group.offsets[:-1], group.offsets[1:]
    yield data, begin, end
    code, shift = data.astype(np.uint32), np.uint32(32 - HASH_BITS)
    for width in (2, 3):
        wide = code[:max(0, len(code) - width + 1)].copy()
        for k in range(1, width):
            wide |= code[k:k + len(wide)] << np.uint32(8 * k)
        last = np.minimum(np.maximum(begin, end - width + 1), len(wide))
        yield (wide * np.uint32(0x9E3779B1)) >> shift, np.minimum(begin, last), last
    if words is not None:
        shift = np.uint64(64 - HASH_BITS)
        yield words.hashes >> shift, words.cuts[:-1], words.cuts[1:]
        pairs, first = words.windows(2)
        cuts = np.searchsorted(first, words.cuts)
        yield pairs >> shift, cuts[:-1], cuts[1:]


def _sizes() -> list[int]:
    return [256] + [1 << HASH_BITS] * 4


def feature_matrix(group: TextGroup, words: Words | None = None) -> np.ndarray:
    """One row of n-gram frequencies for each text."""
    parts = []
    for (buckets, begin, end), size in zip(_items(group, words), _sizes()):
        counts = end - begin
        text = np.repeat(np.arange(group.size), counts)
        inside = np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)
        cells = np.bincount(text * size + buckets[inside].astype(np.int64), minlength=group.size * size)
        parts.append(cells.reshape(group.size, size) / np.maximum(counts, 1)[:, None])
    return np.hstack(parts)


def linear_scores(group: TextGroup, weights: np.ndarray, words: Words | None = None) -> np.ndarray:
    """``feature_matrix(...) @ weights`` without building the matrix."""
    total, first = np.zeros(group.size), 0
    for (buckets, begin, end), size in zip(_items(group, words), _sizes()):
        running = np.zeros(len(buckets) + 1)
        np.cumsum(weights[first:first + size][buckets], out=running[1:])
        total += (running[end] - running[begin]) / np.maximum(end - begin, 1)
        first += size
    return total


def sampled_features(docs: DataFrame, chosen: DataFrame,
                     features: Callable[[TextGroup], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and ``target`` of the documents in ``chosen``, a bounded table (doc_id, target).

    Only the chosen rows are broadcast, and only their features come to the driver.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                rows = features(group).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("target").slice(group.first, group.size),
                     pa.array([row.tobytes() for row in rows], pa.binary())], ["target", "features"])

    joined = docs.join(F.broadcast(chosen.select("doc_id", F.col("target").cast("double"))), "doc_id")
    table = map_batches(joined.select("target", "text"), compute, "target double, features binary").toArrow()
    if not table.num_rows:
        return np.zeros((0, 0), np.float32), np.zeros(0)
    target, found = table["target"].to_numpy(), table["features"]
    rows = np.empty((len(target), len(found[0].as_buffer()) // 4), np.float32)
    for row, value in zip(rows, found):
        row[:] = np.frombuffer(value.as_buffer(), np.float32)
    del table, found
    pa.default_memory_pool().release_unused()
    return rows, target


def sample_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones for the same table however it is partitioned."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
