"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A text column arrives in tasks as one contiguous byte buffer.  Word borders and
word hashes are found with array operations over that buffer, so a task never
builds a Python string per word.  Texts are taken in blocks of a few megabytes,
which bounds a task's memory; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20
_SPAN = 1 << 18  # bytes whose powers are tabulated
_BASE = 0x9E3779B97F4A7C17


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes that end a word: blanks only, or everything in ASCII but letters and digits.
BLANKS = _separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALNUM = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

#: Byte values with A-Z lower-cased.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWER = _powers(_BASE, _SPAN + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _SPAN + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of the texts of one block: hashes, byte borders, and each text's range of words."""

    data: np.ndarray  # bytes of the block
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # word range of text i: first[i] to first[i + 1]
    offsets: np.ndarray  # byte range of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def left_in_text(self) -> np.ndarray:
        """Per word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the texts' offsets in them; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that the texts of a slice hold at most ``max_bytes`` (or are one text)."""
    for batch in batches:
        at, ends = 0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, separators: np.ndarray = BLANKS, fold: bool = False) -> Words:
    """Find and hash the words of each text; ``fold`` lower-cases A-Z first."""
    data, offsets = text_buffer(texts)
    raw = data.tobytes()  # bytes.translate is faster than indexing a table
    if fold:
        raw = raw.translate(FOLD.tobytes())
        data = np.frombuffer(raw, np.uint8)
    inside = np.frombuffer(raw.translate((~separators).tobytes()), bool)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def stem_hashes(found: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, apart from hashes of whole words and other sizes."""
    return mix(_hash_spans(found.data, found.starts, np.minimum(found.ends, found.starts + size)) + np.uint64(size))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + _SPAN, "right"))
        if to <= at:  # one word longer than the table of powers
            out[at] = xxhash.xxh64_intdigest(data[low : ends[at]].tobytes(), 7)
            at += 1
            continue
        values = _BYTES[data[low : ends[to - 1]]]
        values *= _POWER[: len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * _INVERSE[s]
        at = to
    return mix(out)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring sequences from the hashes of both.

    The factor of ``right`` tells their order even where ``right`` was itself joined from two.
    """
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1)) + right * np.uint64(0xA0761D6478BD642F)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words (across texts too; mask those out)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, width, run = None, 0, 1, hashes
    while done < size:
        if size & width:
            part = run[done : done + n]
            out = part if out is None else join_hashes(out, part)
            done += width
        if done < size:
            run = join_hashes(run[:-width], run[width:])
            width *= 2
    return out


def split_lines(found: Words) -> Words:
    """The lines of each text that hold a word, in the form of words; lines end at line feeds."""
    feeds = np.flatnonzero(found.data == 10)
    starts = np.unique(np.concatenate([found.offsets[:-1], feeds + 1]))
    ends = np.concatenate([starts[1:], found.offsets[-1:]])
    ends = ends - np.isin(ends - 1, feeds)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    return Words(found.data, starts, ends, _hash_spans(found.data, starts, ends), np.searchsorted(starts, found.offsets), found.offsets)
