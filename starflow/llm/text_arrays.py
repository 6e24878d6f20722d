"""Texts as byte arrays: the common ground of the text operators.

A column of texts reaches Python as one Arrow buffer holding all texts end to
end. The helpers here cut it into words and hash words and n-grams with a few
array operations per batch, without making a Python string per text or word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

# Bytes of text worked on at once. It bounds a task's memory; results do not depend on it.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_ALPHANUMERIC = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


# ------------------------------------------------------------------ Spark side


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def text_column(docs: DataFrame, name: str) -> Column:
    return docs[quoted(name)]


def map_texts(
    docs: DataFrame,
    compute: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], Sequence[pa.Array]],
    fields: Sequence[T.StructField],
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from the texts, without a shuffle.

    ``compute`` gets the bytes of some texts end to end, the offset of each
    text in them (one more than there are texts) and the rows' record batch,
    and returns one Arrow array for each of ``fields``. A NULL text counts as
    an empty one. ``keep`` names the columns of ``docs`` in the result (all by
    default); one with the name of a new field gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(*[docs[quoted(c)] for c in kept], docs[quoted(text_col)].alias("__text"))
    schema = T.StructType([*[source.schema[i] for i in range(len(kept))], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, len(kept)):
                made = compute(data, offsets, part)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], names=names)

    return source.mapInArrow(run, schema)


def text_chunks(
    batch: pa.RecordBatch, text: int | str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with at most ``chunk_bytes`` of text, or one longer text, each."""
    data, offsets = text_bytes(batch.column(text))
    start, rows = 0, batch.num_rows
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
        end = min(rows, max(end, start + 1))
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's offset in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def ragged(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` of ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


# ------------------------------------------------------------------ hashing


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_NGRAM_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)
_PLACE_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2F))


def hash_ranges(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of the byte ``values`` between each two neighbouring ``edges``, which begin at 0 and cover all.

    Each place in a range has a random factor of its own. (Powers of one base
    would let long words of two letters collide, whatever the base.)
    """
    lengths = np.diff(edges)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    longest = int(lengths.max())
    factors = _PLACE_FACTORS
    if longest > len(factors):
        factors = mix(np.arange(1, longest + 1, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2F))
    places = np.arange(len(values), dtype=np.int32)
    places -= np.repeat(edges[:-1].astype(np.int32), lengths)
    terms = factors.take(places)
    terms *= values
    return mix(np.add.reduceat(terms, edges[:-1]))


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words: a class per byte value (0: none). Neighbouring
    bytes of one class are one word. ``lower`` compares A-Z as a-z."""

    classes: np.ndarray
    lower: bool

    @classmethod
    def between(cls, separators: bytes, lower: bool) -> WordRule:
        """Words are what stands between ``separators``."""
        classes = np.ones(256, np.uint8)
        classes[list(separators)] = 0
        return cls(classes, lower)

    @property
    def values(self) -> np.ndarray:
        values = _BYTE_VALUES.copy()
        if self.lower:
            values[65:91] = values[97:123]
        return values


@dataclass
class Words:
    """The words of some texts: hash, first byte, end byte; ``bounds`` has the
    number of the first word of each text and, last, the number of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def hash_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find and hash all words."""
    n = len(data)
    kinds = np.frombuffer(data.tobytes().translate(rule.classes.tobytes()), np.uint8)
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:n])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] > 0 if n else np.zeros(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    hashes = hash_ranges(rule.values[data], edges)[inside] if n else np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the number of each run's first word."""
    length = len(words.hashes) - n + 1
    if length <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(length, np.uint64)
    for k in range(n):
        total += words.hashes[k : k + length] * _NGRAM_FACTORS[k]
    room = np.repeat(words.bounds[1:], words.counts)[:length] - np.arange(length)
    first = np.flatnonzero(room >= n)
    return mix(total[first]), first


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different byte strings from ``starts`` to ``ends``, and the number of each range's own."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[spread(starts, lengths)])]
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64)


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run that begins at ``starts`` and has ``length`` places."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:size]) > 0


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def join_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray, rule: WordRule) -> list[str]:
    """The kept words of each text with one blank between them."""
    steps = np.zeros(len(data) + 2, np.int8)
    steps[words.starts[keep]] += 1
    text_end = np.zeros(len(data) + 1, bool)
    text_end[offsets] = True
    # The byte behind a word stays too and becomes the blank, unless it is another text's.
    steps[words.ends[keep] + ~text_end[words.ends[keep]]] -= 1
    stay = np.cumsum(steps[: len(data)], dtype=np.int8) > 0
    blanked = np.where(rule.classes[data] == 0, np.uint8(0x20), data)
    texts = []
    last = np.zeros(len(offsets) - 1, np.int64)
    has = np.flatnonzero(np.bincount(words.texts[keep], minlength=len(last)))
    kept = np.flatnonzero(keep)
    last[has] = words.ends[kept[np.searchsorted(words.texts[kept], has, side="right") - 1]]
    for start, end in zip(offsets[:-1].tolist(), last.tolist(), strict=True):
        texts.append(blanked[start:end][stay[start:end]].tobytes().decode() if end else "")
    return texts
