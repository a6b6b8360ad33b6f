"""Pack tokenised documents into training sequences of fixed length.

A document becomes its token ids and one separator id. Only a document longer than a sequence
is cut, into full sequences and one last shorter piece. The pieces are then packed whole into
as few sequences as possible by bin completion (``flowlens.llm.bins``).

The packing depends only on how many pieces have each length, a table with at most one row per
token of a sequence. That table is all the driver sees. Its plan says how many sequences get
which lengths; Spark numbers the pieces of each length and the plan turns that number into a
sequence and an offset.

Null and empty texts are documents that hold only the separator. Repeated rows are packed as
often as they occur. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import WHITE_SPACE, TextGroup, span_hashes, text_groups
from flowlens.llm.bins import pack
from flowlens.llm.storage import carried, map_batches, table, with_fields, written

SEQUENCE_TOKENS, SEPARATOR = 2048, 0
#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 100_000
#: Distinct parts of texts whose ids a Python worker remembers.
REMEMBERED_PARTS = 2_000_000

#: Kinds of byte in a text: 1 letters, 2 digits, 3 marks, 0 those that need the tokenizer itself.
#: Of the bytes beyond ASCII only the letters from U+00C0 to U+00FF count, which start with 0xC3.
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = [1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(0x21, 0x7F)]
_KIND[ord("'")] = 0
_KIND[[0xC3, *range(0x80, 0xC0)]] = 1


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that never joins text across white space.

    Such a tokenizer cuts a text into parts (words, digits, runs of marks) and gives each its ids
    whatever stands around it. The parts are found with numpy, and only those not seen before go
    through the tokenizer, many at a time. Where the cuts are not certain, around apostrophes and
    rarer characters, a part is all that stands between white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # ascending hashes of parts; their ids in self.ids
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _learn(self, hashes: np.ndarray, parts: list[str], simple: np.ndarray) -> None:
        flat, sizes = [self.ids], np.zeros(len(parts), np.int64)
        at = np.flatnonzero(simple)
        for k in range(0, len(at), 2000):  # a simple part ends with its only word-end token
            some = at[k:k + 2000]
            ids = self._encode([" ".join([parts[i] for i in some])])[0]
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(some):
                sizes[some] = np.diff(ends, prepend=0)
                flat.append(ids)
            else:
                simple[some] = False
        order = np.append(at[simple[at]], np.flatnonzero(~simple))
        other = self._encode([parts[i] for i in np.flatnonzero(~simple)])
        sizes[~simple] = [len(x) for x in other]
        begins = np.empty(len(parts), np.int64)
        begins[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([*flat, *other])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def _parts(self, group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all parts, whether each is simple, and each text's first part."""
        word_starts, word_ends, _ = group.spans(WHITE_SPACE)
        data, kind = group.data, _KIND[group.data]
        after_c3 = np.append(False, data[:-1] == 0xC3)[:len(data)]
        odd = (kind == 0) | (after_c3 != ((data & 0xC0) == 0x80)) | (after_c3 & ((data == 0x97) | (data == 0xB7)))
        odd_before = np.append(0, np.cumsum(odd & ~WHITE_SPACE[data]))
        simple_word = odd_before[word_ends] == odd_before[word_starts]
        new = np.append(False, (kind[1:] != kind[:-1]) | (kind[1:] == 2))[:len(data)]
        cuts = np.flatnonzero(new)
        word = np.searchsorted(word_starts, cuts, "right") - 1
        inside = (word >= 0) & (cuts < word_ends[word]) & (cuts > word_starts[word]) if len(word_starts) else word >= 0
        cuts, word = cuts[inside], word[inside]
        starts = np.sort(np.append(word_starts, cuts[simple_word[word]]))
        word = np.searchsorted(word_starts, starts, "right") - 1
        ends = np.minimum(word_ends[word], np.append(starts[1:], len(data)))
        return starts, ends, simple_word[word], np.searchsorted(starts, group.offsets)

    def encode(self, group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts together, and where each text's begin."""
        starts, ends, simple, cuts = self._parts(group)
        hashes = span_hashes(group.data, starts, ends, fold_case=True)
        distinct, first, part = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_PARTS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            data, chosen = group.data.tobytes(), first[new]
            texts = [data[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]
            self._learn(distinct[new], texts, simple[chosen])
            at = np.searchsorted(self.known, distinct)
        begins, sizes = self.begins[at][part], self.sizes[at][part]
        after = np.append(0, np.cumsum(sizes))
        return self.ids[np.arange(after[-1]) + np.repeat(begins - after[:-1], sizes)], after[cuts]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS,
                     keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces of at most ``length`` tokens.

    Columns: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the token ``ids``.
    ``tokenizer`` is the path of its file on every executor.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:  # kept for the worker's next tasks
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        words = _tokenizers[tokenizer]
        for batch in batches:
            for group in text_groups(batch.column("text")):
                rows: list[tuple] = []
                doc_ids, texts = carried(batch, ["doc_id", "text"], group.first, group.size)
                tokens, cuts = words.encode(group)
                special = np.zeros(group.size, bool)
                for content in words.special:
                    special |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
                for k, doc_id in enumerate(doc_ids.to_pylist()):
                    own = words._encode([texts[k].as_py()])[0] if special[k] else tokens[cuts[k]:cuts[k + 1]]
                    ids = np.append(own, np.uint32(SEPARATOR)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        own = ids[start:start + length]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()),
                                     *([own.astype(np.int32)] if keep_ids else [])))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names[:5 + keep_ids])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       columns + (", ids array<int>" if keep_ids else ""))


def numbered(pieces: DataFrame, rows: int) -> DataFrame:
    """Add ``number``, which counts the pieces of each length from 0 without gaps.

    Most pieces may have one length, so each length is numbered in parts of bounded size, and
    every part starts after the pieces of the parts before it.
    """
    parts = 1 + rows // NUMBERED_TOGETHER
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("within", F.row_number().over(within) - 1)
            .join(starts, ["length", "part"])
            .withColumn("number", F.col("before") + F.col("within"))
            .drop("part", "within", "before"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` up to ``capacity``."""
    pieces = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # Every item of a filling stands for a run of consecutively numbered pieces of its length:
    # the first piece goes to the first of the sequences filled that way, and so on.
    runs, used, sequences = [], dict.fromkeys(counts, 0), 0
    for content, times in pack(counts, capacity):
        offset = 0
        for length in content:
            runs.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    runs.sort()
    length, number, sequence, offset = np.array(runs, np.int64).reshape(-1, 4).T
    # Lengths and numbers in one ascending key; a length has fewer than 2 ** 48 pieces.
    keys = (length << 48) + number

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("number").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + numbers, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names),
                 pa.array(sequence[run] + numbers - number[run]), pa.array(offset[run])],
                [*names, "sequence_id", "offset"])

    names = pieces.columns
    schema = with_fields(pieces.schema, sequence_id="long", offset="long")
    return map_batches(numbered(pieces, sum(counts.values())).select(*names, "number"), placed, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, its ``ids`` and the ``doc_ids`` in it."""
    placed = pack_pieces(tokenised_pieces(docs, tokenizer, length, keep_ids=True), length)
    return placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("content")
    ).select("sequence_id", F.flatten("content.ids").alias("ids"), F.col("content.doc_id").alias("doc_ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, without the ids themselves."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenised_pieces(docs, path))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
