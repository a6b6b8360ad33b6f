"""Near duplicates by Order MinHash, checked by a banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it occurred before
(Marçais et al., 2019). A sketch takes the few labelled shingles with the smallest hashes and
keeps them in text order, so two texts share it when they have the same content in the same
order. Texts that share a sketch are candidates. Their similarity is the number of shingles that
an alignment matches in order, divided by that of all shingles in either; from 0.8 they are near
duplicates. The alignment only looks at the band that such a similarity allows.

Equal texts are one text from the start. Candidates that share a sketch are first compared with a
common leader, which settles most of them. Where a sketch still holds several classes, as for pages
with a long template in common, its texts are split by their rarest shingles: two near duplicates
have so many shingles in common that one of them is among the rarest of both (prefix filtering;
Chaudhuri et al., 2006; Xiao et al., 2008). Texts that share such a shingle are compared with drawn
members of its largest class, and then with every text of another class that their lengths and the
places of the shingle allow. No near duplicates that share a sketch are missed, and a template itself, which is
common, brings no texts together.

Texts of fewer than five words have one shingle, the whole text. Null counts as an empty text, and
empty texts are equal. Rows with a null ``doc_id`` join only texts equal to theirs. Rows that repeat
both ``doc_id`` and text get the same decision. Other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import TextGroup, mixed, text_groups
from flowlens.llm.components import components
from flowlens.llm.features import Words
from flowlens.llm.storage import map_batches, table, written

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 agree in a sketch of three shingles with probability 0.5, and in at
#: least one of 16 with 0.99999.
SKETCHES, SKETCH_SHINGLES = 16, 3
#: Shingles are counted in so many buckets, to tell rare ones from common ones.
COUNTERS = 1 << 20
#: So often texts are compared with drawn members of large classes before all other pairs are.
LEADER_TURNS = 2
#: Which shingles a text has, in 512 bits: each shingle flips one of them.
BIT_COLUMNS = [f"bits_{k}" for k in range(8)]
_NONE = np.uint64(2**64 - 1)


def labelled_shingles(group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (shingle, earlier occurrences) in text order, and where each text's begin."""
    words = Words(group)
    hashes, first = words.windows(SHINGLE_WORDS)
    text = words.text[first]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = [mixed(np.array([words.hashes[words.cuts[i]:words.cuts[i + 1]].dot(
            np.arange(1, words.counts[i] + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1))]))[0] for i in short]
        hashes, text = np.append(hashes, np.array(whole, np.uint64)), np.append(text, short)
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(keys)]
    begins = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    earlier = np.empty(len(keys), np.uint64)
    earlier[order] = np.arange(len(keys)) - begins
    return mixed(hashes + earlier * np.uint64(0xA0761D6478BD642F)), np.searchsorted(text, np.arange(group.size + 1))


def sketches(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of ``SKETCHES`` keys for each text that has shingles."""
    counts = np.diff(cuts)
    begins, sizes = cuts[:-1][counts > 0], counts[counts > 0]
    keys = np.empty((len(sizes), SKETCHES), np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    for k in range(SKETCHES if len(sizes) else 0):
        values = (shingles ^ mixed(np.array([k + 1], np.uint64))) * np.uint64(0x9FB21C651E98DF25)
        values ^= values >> np.uint64(32)
        chosen = []
        for _ in range(SKETCH_SHINGLES):
            lowest = np.minimum.reduceat(values, begins)
            at = np.flatnonzero(values == lowest[text])
            at = at[np.append(True, text[at[1:]] != text[at[:-1]])]  # one for each text
            chosen.append(np.where(lowest == _NONE, len(shingles), at))
            values[at] = _NONE
        ordered = np.sort(np.column_stack(chosen), axis=1)  # by place in the text
        values = np.append(shingles, np.uint64(0))[ordered]
        key = np.full(len(sizes), k, np.uint64)
        for column in range(SKETCH_SHINGLES):
            key = mixed(key * np.uint64(3) + values[:, column])
        keys[:, k] = key
    return keys


def aligned_similarity(x: np.ndarray, y: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched in order over all shingles of both texts; 0 if surely below ``least``."""
    total = len(x) + len(y)
    needed = least * total / (1 + least)
    if min(len(x), len(y)) < needed:
        return 0.0
    _, in_x, in_y = np.intersect1d(x, y, return_indices=True)
    band = np.abs(in_x - in_y) <= total - 2 * needed
    in_x, in_y = in_x[band], in_y[band]
    if len(in_x) < needed:
        return 0.0
    places = in_y[np.argsort(in_x)]
    matched = len(places)
    if (np.diff(places) < 0).any():
        ends: list[int] = []  # the smallest place at which a match of each length can end
        for place in places.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        matched = len(ends)
    return matched / (total - matched)


def _text_id(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id``, the number of ``shingles`` and the sketch ``keys``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                shingles, cuts = labelled_shingles(group)
                counts = np.diff(cuts)
                keys = sketches(shingles, cuts).view(np.int64).ravel()
                offsets = np.append(0, np.cumsum(np.where(counts > 0, SKETCHES, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(group.first, group.size) for c in ("doc_id", "text_id")),
                     pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
                    ["doc_id", "text_id", "shingles", "keys"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), _text_id(F.col("text")).alias("text_id"), "text"),
                       compute, "doc_id long, text_id binary, shingles long, keys array<long>")


def _sequences(docs: DataFrame) -> DataFrame:
    """``text_id`` and its labelled shingles in text order, four bytes each."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                shingles, cuts = labelled_shingles(group)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").slice(group.first, group.size),
                     pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["text_id", "sequence"])

    return map_batches(docs.select("text_id", "text"), compute, "text_id binary, sequence binary")


def _verified(pairs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [aligned_similarity(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32),
                                          least) >= least
                       for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    of = lambda node, name: sequences.select(F.col("text_id").alias(node), F.col("sequence").alias(name))
    return map_batches(pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y"),
                       compute, "a binary, b binary")


def _shingle_counts(sequences: DataFrame) -> np.ndarray:
    """How many texts have a shingle of each bucket; never less than those that have one shingle."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column("sequence").to_pylist()), np.uint32)
            counts += np.bincount(shingles % COUNTERS, minlength=COUNTERS)
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts[buckets])], ["bucket", "texts"])

    rows = map_batches(sequences.select("sequence"), compute, "bucket long, texts long").groupBy("bucket").agg(
        F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["texts"].to_numpy()
    return counts


def _rare_shingles(sequences: DataFrame, least: float) -> DataFrame:
    """``text_id, shingle``, the text's number of ``shingles`` and how many are ``left`` from this one on.

    The shingles of a text are put in order from rare to common. Near duplicates have at least
    the share ``least`` of them in common, so the first common one has as many left. Shingles
    that no other text has are left out.
    """
    counts = _shingle_counts(sequences)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, sequence in zip(batch.column("text_id"), batch.column("sequence")):
                shingles = np.frombuffer(sequence.as_py(), np.uint32)
                texts = counts[shingles % COUNTERS]
                order = np.lexsort((shingles, texts))
                left = len(shingles) - np.arange(len(shingles))
                chosen = (texts[order] > 1) & (left >= least * len(shingles) - 1e-6)
                size = int(chosen.sum())
                flips = np.bincount(shingles % (64 * len(BIT_COLUMNS)), minlength=64 * len(BIT_COLUMNS)) & 1
                bits = np.packbits(flips.astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text_id.as_py()] * size, pa.binary()), pa.array(shingles[order][chosen].view(np.int32)),
                     pa.array(np.full(size, len(shingles), np.int32)), pa.array(left[chosen].astype(np.int32)),
                     *(pa.array(np.full(size, value)) for value in bits)],
                    ["text_id", "shingle", "shingles", "left", *BIT_COLUMNS])

    return map_batches(sequences, compute, "text_id binary, shingle int, shingles int, left int, "
                       + ", ".join(f"{name} long" for name in BIT_COLUMNS))


def _placed(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each text's class so far."""
    return texts.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id"))


def _possible(least: float) -> Column:
    """Whether texts x and y of different classes can be near duplicates whose first common shingle is this.

    Shingles that both texts have flip the same bits, so the texts differ in at least as many
    shingles as bits (bitmap filter; Sandes et al., 2020).
    """
    total = F.col("x.shingles") + F.col("y.shingles")
    needed = least / (1 + least) * total - 1e-6
    differing = sum((F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in BIT_COLUMNS), F.lit(0))
    return ((F.col("x.root") != F.col("y.root")) & (F.least("x.left", "y.left") >= needed)
            & (differing <= total - 2 * needed))


def _pairs_with_leaders(rare: DataFrame, least: float, turn: int) -> DataFrame:
    """Pairs (a, b) of each text and a member of the largest class of each of its rare shingles.

    Every shingle and ``turn`` draws another member, so a text meets many members of a large class
    and joins it unless it is like few of them. A shingle gives at most one pair for each of its texts.
    """
    drawn = F.xxhash64("text_id", "shingle", F.lit(turn)).alias("drawn")
    leaders = rare.groupBy("shingle", "root").agg(F.count("*").alias("size"), F.min(F.struct(
        drawn, "text_id", "root", "shingles", "left", *BIT_COLUMNS)).alias("y")).groupBy("shingle").agg(
        F.max_by("y", "size").alias("y"), F.count("*").alias("classes")).where("classes > 1")
    return rare.alias("x").join(leaders, "shingle").where(_possible(least)).select(
        F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b")).distinct()


def _pairs_between_classes(rare: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different classes that can be near duplicates.

    The largest class of a shingle is only paired with the others, never with itself. The shorter
    text of a pair needs more of its shingles in common than the longer, so fewer of them count.
    """
    main = rare.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", "count").alias("main"), F.count("*").alias("classes")).where("classes > 1")
    rare = written(rare.join(main.drop("classes"), "shingle"), "mixed-shingles")
    others = rare.where("root <> main")

    def pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        early = F.col("left") >= 2 * least / (1 + least) * F.col("shingles") - 1e-6
        return shorter.where(early).alias("x").join(longer.alias("y"), "shingle").where(
            _possible(least) & (F.col("x.shingles") <= F.col("y.shingles"))).select(
            F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b"))

    return pairs(others, rare).union(pairs(rare.where("root = main"), others)).distinct()


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept`` and the hash ``text_id``.

    ``class_id`` is the smallest ``doc_id`` of all documents that near duplicates connect, and that
    document stays.
    """
    every = written(_sketched(docs), "sketches")
    texts = every.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"),
                                         F.first("keys").alias("keys"))
    entries = written(texts.where("doc_id IS NOT NULL").select(
        "text_id", "doc_id", "shingles", F.explode("keys").alias("key")), "sketch-entries")
    shared = written(entries.groupBy("key").count().where("count > 1").select("key"), "shared-sketches")
    members = written(entries.join(shared, "key"), "sketch-members")

    # Only texts that share a sketch are read again; of equal texts, one.
    chosen = members.select("doc_id", "text_id").distinct()
    sequences = written(_sequences(
        docs.select("doc_id", "text", _text_id(F.col("text")).alias("text_id"))
        .join(chosen, ["doc_id", "text_id"]).dropDuplicates(["text_id"])), "sequences")

    # The smallest hash leads, as in the search for components, which then takes few rounds.
    leaders = members.groupBy("key").agg(F.min(F.struct("text_id", "shingles")).alias("leader"))
    shorter = F.least("shingles", "leader.shingles") / F.greatest("shingles", "leader.shingles")
    pairs = members.join(leaders, "key").where((F.col("text_id") != F.col("leader.text_id")) & (shorter >= least)).select(
        F.col("text_id").alias("a"), F.col("leader.text_id").alias("b")).distinct()
    roots = components(_verified(pairs, sequences, least))

    placed = _placed(members.select("text_id", "key"), roots)
    mixed_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = placed.join(mixed_keys, "key", "left_semi").select("text_id").distinct()
    unsettled = written(sequences.join(unsettled, "text_id"), "unsettled")
    if not unsettled.isEmpty():
        rare = written(_rare_shingles(unsettled, least), "rare-shingles")
        for turn in range(LEADER_TURNS):
            pairs = _pairs_with_leaders(_placed(rare, roots), least, turn)
            roots = components(_verified(pairs, unsettled, least), roots)
        pairs = _pairs_between_classes(_placed(rare, roots), least)
        roots = components(_verified(pairs, unsettled, least), roots)

    documents = every.select("doc_id", "text_id").join(
        roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    documents = written(documents.select("doc_id", "text_id", F.coalesce("root", "text_id").alias("root")), "text-classes")
    classes = written(documents.groupBy("root").agg(F.min("doc_id").alias("class_id"),
                                                    F.count("*").alias("class_size")).where("class_size > 1"), "classes")
    alone = F.col("class_size").isNull()
    return documents.join(classes, "root", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"), "text_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns. Rows with a null ``doc_id`` all stay."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id", "text_id")
    same = (docs["doc_id"] == dropped["doc_id"]) & (_text_id(docs["text"]) == dropped["text_id"])
    return docs.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))
