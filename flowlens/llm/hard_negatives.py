"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every anchor is scored against every row by an exact integer inner product. Anchors and rows are
packed into tiles, and a tile of anchors is multiplied with a tile of rows by Strassen's
recursion. Its additions are exact in 64-bit integers: overflow on the way cancels out, as long as
the score itself fits. A first pass keeps each anchor's best rows of its own label (the positives), a
second one, for every positive, the best rows of other labels whose score lies in a window set by the
positive's. Both keep short sorted lists (heaps) that can be merged in any order.

The tiles form a grid. One task holds one block of anchors and reads one block of rows past it, so
memory does not grow with the input and no pair of rows ever becomes a record.

Rows with a null id, a null label, or a null or non-finite value in their vector take no part. Of
rows that repeat an id, the one with the smallest label (then vector) counts. Shorter vectors are
filled up with zeros. Equal scores are ordered by id. An anchor without positives, and a positive
without negatives, gives no rows; so does an empty table. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import map_batches, table, written

POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive.
LOWEST, HIGHEST = 30, 90
TILE_ROWS = 1024
#: Tiles of anchors that one task holds, and tiles of rows that it reads past them.
ANCHOR_TILES, ROW_TILES = 16, 256
_LEAF = 32
_NO_ID, _NO_SCORE = np.iinfo(np.int64).max, -np.iinfo(np.int64).max

_TILE = "anchors boolean, ids binary, labels binary, width int, vectors binary, positives binary, scores binary"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, by Strassen's seven products of halves."""
    m, k, n = a.shape[0], a.shape[1], b.shape[1]
    if min(m, k, n) <= _LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
        return product(a, b)[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    top = int(np.abs(out).max(initial=0))
    if top * top * max(1, out.shape[1]) > _NO_ID:
        raise ValueError("vector values are too large: their scores do not fit into 64 bits")
    return out


def _fixed(lists: pa.ListArray, size: int, missing: int) -> np.ndarray:
    counts = np.diff(lists.offsets.to_numpy())
    out = np.full((len(counts), size), missing, np.int64)
    out[np.arange(size) < counts[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _packer(anchors: bool, positives: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("id", "label"))
            vectors = _matrix(batch.column("vector"))
            kind = np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.int64
            found = [_fixed(batch.column(n), positives, missing).astype(np.int64) if n in batch.schema.names else None
                     for n, missing in (("positive_ids", _NO_ID), ("positive_scores", _NO_SCORE))]
            by_label = np.argsort(labels, kind="stable")
            out = []
            for k in range(0, len(ids), TILE_ROWS):
                some = by_label[k:k + TILE_ROWS]
                some = some[np.argsort(ids[some])]  # so that a stable sort by score orders ties by id
                out.append({"anchors": anchors, "ids": ids[some].tobytes(), "labels": labels[some].tobytes(),
                            "width": vectors.shape[1], "vectors": vectors[some].astype(kind).tobytes(),
                            "positives": None if found[0] is None else found[0][some].tobytes(),
                            "scores": None if found[1] is None else found[1][some].tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("anchors", pa.bool_()), ("ids", pa.binary()), ("labels", pa.binary()), ("width", pa.int32()),
                    ("vectors", pa.binary()), ("positives", pa.binary()), ("scores", pa.binary())]))
    return pack


class _Tile:
    def __init__(self, row: dict):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        values = row["vectors"]
        kind = np.int16 if len(values) == 2 * len(self.ids) * row["width"] else np.int64
        self.vectors = np.frombuffer(values, kind).reshape(len(self.ids), -1).astype(np.int64)
        self.positives, self.scores = (None if row[n] is None else np.frombuffer(row[n], np.int64).reshape(
            len(self.ids), -1) for n in ("positives", "scores"))

    def scored(self, other: "_Tile") -> np.ndarray:
        width = max(self.vectors.shape[1], other.vectors.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.vectors, other.vectors))
        return product(a, b.T)


class Heaps:
    """The ``size`` best (score, id) of each of many lists; better is a higher score, then a lower id."""

    def __init__(self, lists: int, size: int):
        self.scores, self.ids = np.full((lists, size), _NO_SCORE), np.full((lists, size), _NO_ID)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, ids])
        best = np.lexsort((ids, -scores))[:, :self.ids.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def add_sorted(self, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Offer one ordered row of candidates to each list, of which only the ``wanted`` ones count."""
        place = np.cumsum(wanted, axis=1, dtype=np.int32)
        size = self.ids.shape[1]
        rows, columns = np.nonzero(wanted & (place <= size))
        new = Heaps(len(scores), size)
        new.scores[rows, place[rows, columns] - 1] = scores[rows, columns]
        new.ids[rows, place[rows, columns] - 1] = ids[rows, columns]
        self.merge(new.scores, new.ids)


def _windows(scores: np.ndarray, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole score of a negative, for each score of a positive."""
    known = np.where(scores == _NO_SCORE, -1, scores)  # a window below zero is empty
    return -(-lowest * known // 100), highest * known // 100


def _scanner(positives: int, negatives: int, lowest: int, highest: int
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read a cell's anchors, then its other tiles, and return the anchors' heaps."""
    def results(anchors: list[tuple[_Tile, list[Heaps]]]) -> Iterator[pa.RecordBatch]:
        for tile, heaps in anchors:
            for k, heap in enumerate(heaps):
                rows, columns = np.nonzero(heap.ids != _NO_ID)
                second = tile.scores is not None
                yield pa.RecordBatch.from_arrays([
                    pa.array(tile.ids[rows]),
                    pa.array(tile.positives[rows, k] if second else heap.ids[rows, columns]),
                    pa.array(tile.scores[rows, k] if second else heap.scores[rows, columns]),
                    pa.array(heap.ids[rows, columns] if second else np.zeros(len(rows), np.int64)),
                    pa.array(heap.scores[rows, columns] if second else np.zeros(len(rows), np.int64))],
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors = None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["cell"] != cell:
                yield from results(anchors)
                cell, anchors = row["cell"], []
            tile = _Tile(row)
            if row["anchors"]:
                lists, size = (1, positives) if tile.scores is None else (positives, negatives)
                anchors.append((tile, [Heaps(len(tile.ids), size) for _ in range(lists)]))
                continue
            for anchor, heaps in anchors:
                if anchor.scores is None and not np.isin(anchor.labels, tile.labels).any():
                    continue
                scores = anchor.scored(tile)
                order = np.argsort(-scores, axis=1, kind="stable")
                scores, ids = np.take_along_axis(scores, order, 1), tile.ids[order]
                same = tile.labels[order] == anchor.labels[:, None]
                if anchor.scores is None:
                    heaps[0].add_sorted(scores, ids, same & (ids != anchor.ids[:, None]))
                    continue
                low, high = _windows(anchor.scores, lowest, highest)
                for k, heap in enumerate(heaps):
                    heap.add_sorted(scores, ids, ~same & (scores >= low[:, k:k + 1]) & (scores <= high[:, k:k + 1]))
        yield from results(anchors)
    return scan


def _best(scanned: DataFrame, keys: list[str], kind: str, size: int) -> DataFrame:
    """Merge the heaps of all tasks; ``rank`` counts from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return scanned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has a bigint ``id``, an integer ``label`` and a ``vector`` of bigints. ``is_anchor``
    is a condition over these columns.
    """
    spark = vectors.sparkSession
    usable = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL "
                           "AND forall(vector, x -> x IS NOT NULL)")
    rows = usable.groupBy("id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row")).select(
        "id", "row.label", "row.vector")
    rows = written(rows, "vectors")
    tiles = written(map_batches(rows, _packer(False, positives), _TILE), "vector-tiles")
    row_blocks = max(-(-tiles.count() // ROW_TILES), min(tiles.count(), spark.sparkContext.defaultParallelism), 1)
    scan = _scanner(positives, negatives, lowest, highest)
    anchors = rows.where(is_anchor)

    def scanned(of: DataFrame) -> DataFrame:
        packed = written(map_batches(of, _packer(True, positives), _TILE), "anchor-tiles")
        anchor_blocks = max(1, -(-packed.count() // ANCHOR_TILES))
        place, count = F.xxhash64("ids"), row_blocks * anchor_blocks
        cells = packed.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))).withColumn(
            "cell", F.col("cell") * anchor_blocks + F.pmod(place, F.lit(anchor_blocks)))
        other = tiles.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))).withColumn(
            "cell", F.pmod(place, F.lit(row_blocks)) * anchor_blocks + F.col("cell"))
        grid = cells.unionByName(other).withColumn("cell", F.col("cell").cast("int"))
        return map_batches(grid.repartitionById(count, F.col("cell")).sortWithinPartitions("cell", F.desc("anchors")), scan,
                           "anchor_id bigint, positive_id bigint, positive_score bigint, "
                           "negative_id bigint, negative_score bigint")

    best = _best(scanned(anchors), ["anchor_id"], "positive", positives)
    known = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score")))
                                          .alias("found"))
    known = known.select(F.col("anchor_id").alias("id"), F.col("found.positive_id").alias("positive_ids"),
                         F.col("found.positive_score").alias("positive_scores"))
    found = _best(scanned(anchors.join(known, "id")), ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every value; null for a vector with a null or non-finite value."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for the anchors whose ``vec_id`` is divisible by 100.

    The labels of rows whose id is divisible by 7 are moved on by one, so that some positives are wrong,
    as in labels made by hand.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
