"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Text statistics need every word of every document. Splitting each text in Python costs more
than the statistics themselves, so the functions here work on a whole Arrow column: one
table lookup marks the separators, and span hashes come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**64, 256, dtype=np.uint64, endpoint=False)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters that are neither letters nor digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= size:
        def running(base: int) -> np.ndarray:
            factors = np.full(max(size, _BLOCK) + 1, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _powers, _inverses = running(_BASE), running(pow(_BASE, -1, 2**64))
    return _powers, _inverses


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ascending spans that do not overlap."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[last - 1] - base)
        powers, inverses = _power_tables(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * powers[:size], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[end] - sums[begin]) * inverses[begin]
        first = last
    return mixed(out)


class TextGroup:
    """The bytes of consecutive texts; nulls count as empty texts.

    ``offsets[i]:offsets[i + 1]`` are the bytes of text i. ``first`` is the position of the
    group's first text in the column it was cut from.
    """

    def __init__(self, texts: pa.Array, first: int = 0):
        self.first, self.size = first, len(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = whole[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words between separators, and each text's first word."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        cuts = np.unique(self.offsets[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word would run on into the next text
        if len(cuts):
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def sums(self, positions: np.ndarray, per_item: np.ndarray) -> np.ndarray:
        """Sum ``per_item`` between consecutive ``positions``, one value for each text."""
        running = np.zeros(len(per_item) + 1, np.float64 if per_item.dtype.kind == "f" else np.int64)
        np.cumsum(per_item, out=running[1:])
        return running[positions[1:]] - running[positions[:-1]]


def text_groups(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextGroup]:
    """Cut a text column into groups of bounded size, in order."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
        yield TextGroup(texts.slice(first, last - first), first)
        first = last
