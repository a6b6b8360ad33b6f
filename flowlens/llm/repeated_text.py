"""Remove every passage of 200 bytes or more that also stands somewhere else.

A suffix array would sort every place of every text by what follows. Most places need not be sorted
to find long repeats. Of the 32-byte strings in a window of 200 bytes, the one with the smallest hash
is its anchor. Equal windows have the same anchor at the same place, so only suffixes that start at
anchors are sorted, about one in 85 places, and of these only those whose first 32 bytes occur twice.

Each task sorts its suffixes into front-coded runs, which go to the tasks that own their first
bytes and are merged there without comparing known prefixes again (``merged_runs``). The merge
tells which suffixes agree for how long. Together with the bytes before the anchor this says for every
window whether an equal one exists. Suffixes with equal surroundings inside one run settle each other, and
only one of them is sent. An anchor that very many different texts share is not gathered in one task: its
windows are counted one by one, by a 128-bit digest, all over the cluster.

Windows are judged on the input, not on what is left, and never cross documents. Null counts as an empty
text. Repeated rows are documents of their own, so they lose all text of 200 bytes or more. Other columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import TextGroup, mixed, text_groups
from flowlens.llm.merged_runs import front_coded, merged
from flowlens.llm.storage import map_batches, table, written

WINDOW, ANCHOR = 200, 32
#: Suffixes that one task merges, and texts with one anchor from which its windows are counted singly.
MERGED_TOGETHER, COMMON = 60_000, 500_000
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = ("bucket int, shared binary, sizes binary, rests binary, left_sizes binary, lefts binary, keys binary, "
        "starts binary, settled_keys binary, settled_starts binary, settled_ends binary")
_FOUND = "key binary, begin bigint, end bigint"


class Anchors:
    """The anchors of a group of texts, and the first and last window that each has."""

    def __init__(self, group: TextGroup):
        self.group = group
        hashes, width = _BYTE[group.data], 1
        while width < ANCHOR:  # double the hashed length
            hashes = hashes[:-width] * (_STEP + np.uint64(2 * width)) + hashes[width:] if len(hashes) > width else hashes[:0]
            hashes ^= hashes >> np.uint64(32)
            width *= 2
        places = WINDOW - ANCHOR + 1
        count = max(0, len(hashes) - places + 1)
        order = (hashes * _STEP & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        order = np.append(order, np.full(-len(order) % places, 2**64 - 1, np.uint64)).reshape(-1, places)
        ahead = np.minimum.accumulate(order, axis=1).ravel()
        behind = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(behind[:count], ahead[places - 1:places - 1 + count])
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(group.data) + 1, np.int8)  # windows that do not run on into the next text
        long = np.flatnonzero(np.diff(group.offsets) >= WINDOW)
        inside[group.offsets[long]] += 1
        inside[group.offsets[long + 1] - WINDOW + 1] -= 1
        inside = np.cumsum(inside[:count], dtype=np.int8).astype(bool)
        new = np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1])[:count] & inside
        self.first = np.flatnonzero(new)
        last = np.append(anchor[1:] != anchor[:-1], True)[:count] | np.append(~inside[1:], True)[:count]
        self.last = np.flatnonzero(last & inside)
        self.place = anchor[self.first]
        self.hashes = hashes[self.place].view(np.int64)
        self.text = np.searchsorted(group.offsets, self.first, "right") - 1


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch.column("text")):
            found = Anchors(group)
            keys = batch.column("key").take(pa.array(found.text + group.first))
            yield pa.RecordBatch.from_arrays([keys, pa.array(found.hashes)], ["key", "anchor"])


def _flat(parts: list[bytes]) -> tuple[bytes, bytes]:
    return np.array([len(p) for p in parts], np.uint8).tobytes(), b"".join(parts)


def _parts(sizes: bytes, data: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _known(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.unique(batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def _runs(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted, front-coded runs of the suffixes whose anchor occurs again, one row for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, keys = _known(batch, "repeated"), batch.column("key").to_pylist()
            rights, lefts, owners, starts, hashes = [], [], [], [], []
            for group in text_groups(batch.column("text")):
                found, data = Anchors(group), group.data.tobytes()
                at = np.flatnonzero(np.isin(found.hashes, wanted))
                first, place, text = found.first[at], found.place[at], found.text[at]
                rights += [data[a:b] for a, b in zip(place.tolist(), (found.last[at] + WINDOW).tolist())]
                lefts += [data[a:b] for a, b in zip(first.tolist(), place.tolist())]
                owners += [keys[k] for k in (text + group.first).tolist()]
                starts.append(first - group.offsets[text])
                hashes.append(found.hashes[at])
            if not rights:
                continue
            start = np.concatenate(starts)
            bucket = (mixed(np.concatenate(hashes).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.array(sorted(range(len(rights)), key=lambda k: (rights[k], lefts[k])))
            order = order[np.argsort(bucket[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            out = []
            for a, b in zip(cuts, cuts[1:]):
                some = order[a:b].tolist()
                equal = [rights[i] == rights[j] and lefts[i] == lefts[j] for i, j in zip(some, some[1:])]
                settled = [i for i, x, y in zip(some, [False, *equal], [*equal, False]) if x or y]
                sent = [i for i, x in zip(some, [False, *equal]) if not x]
                lengths, rests = front_coded([rights[i] for i in sent])
                sizes, rest = _flat(rests)
                left_sizes, left = _flat([lefts[i] for i in sent])
                ends = np.array([len(lefts[i]) + len(rights[i]) for i in settled], np.int64) + start[settled]
                out.append({
                    "bucket": int(bucket[some[0]]), "shared": bytes(lengths), "sizes": sizes, "rests": rest,
                    "left_sizes": left_sizes, "lefts": left, "keys": b"".join([owners[i] for i in sent]),
                    "starts": start[sent].tobytes(), "settled_keys": b"".join([owners[i] for i in settled]),
                    "settled_starts": start[settled].tobytes(), "settled_ends": ends.tobytes()})
            kinds = {n: pa.int32() if n == "bucket" else pa.binary() for n in out[0]}
            yield pa.RecordBatch.from_pylist(out, pa.schema(list(kinds.items())))
    return run


def repeated_windows(common: np.ndarray, lengths: np.ndarray, lefts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the fewest and most bytes before the anchor at which a repeated window starts.

    ``common`` is what each suffix shares with the one before, ``lengths`` how long it is. A window that
    starts ``before`` bytes ahead of the anchor is repeated if another suffix agrees for the
    remaining bytes and has the same ``before`` bytes ahead of it. The second result is -1 if none is.
    """
    sizes = np.array([len(x) for x in lefts], np.int64)
    ahead = np.zeros((len(lefts), int(sizes.max(initial=0))), np.uint8)  # nearest byte first
    ahead[np.arange(ahead.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join([x[::-1] for x in lefts]), np.uint8)
    fewest, most = np.full(len(lefts), WINDOW), np.full(len(lefts), -1)
    hashes = np.zeros(len(lefts), np.uint64)
    for before in range(ahead.shape[1] + 1):
        if before:
            hashes = mixed(hashes * _STEP + _BYTE[ahead[:, before - 1]])
        taking_part = np.flatnonzero((lengths >= WINDOW - before) & (sizes >= before))
        agreeing = np.cumsum(common < WINDOW - before).astype(np.uint64)
        keys = mixed(agreeing * np.uint64(0xD6E8FEB86659FD93) + hashes)[taking_part]
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        found = taking_part[order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]]
        fewest[found], most[found] = np.minimum(fewest[found], before), before
    return fewest, most


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a task and return where its repeated passages are."""
    def found(keys: list[bytes] | bytes, begins: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        keys = [keys[k:k + 16] for k in range(0, len(keys), 16)] if isinstance(keys, bytes) else keys
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(begins), pa.array(ends)],
                                          ["key", "begin", "end"])

    runs, lefts, keys, starts = [], [], [], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield found(row["settled_keys"], *(np.frombuffer(row[n], np.int64) for n in ("settled_starts", "settled_ends")))
        runs.append(zip(row["shared"], _parts(row["sizes"], row["rests"])))
        lefts.append(_parts(row["left_sizes"], row["lefts"]))
        keys.append(row["keys"])
        starts.append(np.frombuffer(row["starts"], np.int64))
    if not runs:
        return
    taken = [0] * len(runs)
    origin, common, lengths = [], [], []
    for run, same, suffix in merged(runs):
        origin.append((run, taken[run]))
        taken[run] += 1
        common.append(same)
        lengths.append(len(suffix))
    before = [lefts[run][k] for run, k in origin]
    fewest, most = repeated_windows(np.array(common), np.array(lengths), before)
    some = np.flatnonzero(most >= 0)
    place = np.array([starts[run][k] for run, k in origin], np.int64)[some] + np.array([len(x) for x in before])[some]
    yield found([keys[run][16 * k:16 * k + 16] for run, k in (origin[i] for i in some)],
                place - most[some], place - fewest[some] + WINDOW)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every window whose anchor is too common to be gathered."""
    for batch in batches:
        wanted, keys = _known(batch, "common"), batch.column("key")
        for group in text_groups(batch.column("text")):
            found, data = Anchors(group), group.data.tobytes()
            at = np.flatnonzero(np.isin(found.hashes, wanted))
            counts = found.last[at] - found.first[at] + 1
            window = np.repeat(found.first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            text = np.repeat(found.text[at], counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([blake2b(data[w:w + WINDOW], digest_size=16).digest() for w in window.tolist()], pa.binary()),
                keys.take(pa.array(text + group.first)), pa.array(window - group.offsets[text])], ["window", "key", "begin"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, begins, ends in zip(texts, batch.column("begins").to_pylist(), batch.column("ends").to_pylist()):
            text, kept, spans, upto = text or b"", [], 0, -1
            for begin, end in zip(begins or [], ends or []):
                if begin > upto:
                    kept.append(text[max(upto, 0):begin])
                    spans += 1
                upto = max(upto, end)
            kept = b"".join([*kept, text[max(upto, 0):]])
            out.append((len(text), len(text) - len(kept), spans, sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", *names])


def repeated_passages(keyed: DataFrame, common_from: int = COMMON) -> DataFrame:
    """Where texts hold repeated windows: ``key``, ``begin`` and ``end`` in bytes.

    ``keyed`` has a ``text`` and a binary ``key`` of 16 bytes that equal texts share.
    """
    anchors = written(map_batches(keyed, _anchor_hashes, "key binary, anchor bigint"), "anchors")
    counts = written(anchors.groupBy("anchor").count().where("count > 1"), "repeated-anchors")
    total, top = counts.agg(F.sum("count"), F.max("count")).first()
    marks = anchors.join(counts, "anchor").groupBy("key").agg(
        F.collect_set(F.when(F.col("count") < common_from, F.col("anchor"))).alias("repeated"),
        F.collect_set(F.when(F.col("count") >= common_from, F.col("anchor"))).alias("common"))
    marked = keyed.join(marks, "key")
    buckets = max(1, -(-(total or 0) // MERGED_TOGETHER))
    runs = map_batches(marked.select("key", "text", "repeated"), _runs(buckets), _RUN)
    found = map_batches(runs.repartitionById(buckets, F.col("bucket")), _merge, _FOUND)
    if (top or 0) >= common_from:
        windows = written(map_batches(marked.where("size(common) > 0").select("key", "text", "common"), _single_windows,
                                      "window binary, key binary, begin bigint"), "single-windows")
        again = windows.groupBy("window").count().where("count > 1")
        found = found.union(windows.join(again, "window").select("key", "begin", F.col("begin") + WINDOW))
    return found


def remove_repeats(docs: DataFrame, common_from: int = COMMON) -> DataFrame:
    """Every document without its repeated passages (``kept``, UTF-8 bytes), and how much went."""
    key = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    passages = repeated_passages(keyed.select("key", "text"), common_from).distinct().groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("found"))
    passages = written(passages.select("key", F.col("found.begin").alias("begins"), F.col("found.end").alias("ends")),
                       "passages")
    return map_batches(keyed.join(passages, "key", "left").drop("key"), _cleaned,
                       f"doc_id {key}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of the ``documents`` stands elsewhere too, and a digest of the rest."""
    return remove_repeats(table(spark, tables_dir, "documents")).drop("kept")
