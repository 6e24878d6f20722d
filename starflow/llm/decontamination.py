"""Removal of benchmark passages from training texts.

The word windows of the benchmark are hashed into a set that is sent to every
executor; the texts are scanned once against it, and each hash hit is verified
word by word. Larger benchmarks are scanned block by block, and each scan is
written out before the next block is made. So memory stays bounded, on the
driver too, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.text_arrays import (
    ASCII_ALPHANUMERIC,
    WordRule,
    covered,
    hash_words,
    map_texts,
    ngram_hashes,
    quoted,
    text_bytes,
)
from starflow.session import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20

# Letters, digits and every character outside ASCII form words.
RULE = WordRule.between(bytes(b for b in range(128) if b not in ASCII_ALPHANUMERIC), lower=True)
_FILTER_BITS = 20

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("contaminated", T.BooleanType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
]


class WindowSet:
    """The windows of some benchmark items, found by hash and verified by their words."""

    def __init__(self, items: list[tuple[object, str | None]], window_words: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        words = hash_words(data, offsets, RULE)
        self.windows: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        lengths = np.minimum(words.counts, window_words)
        for length in set(lengths.tolist()) - {0}:
            found = self.windows.setdefault(length, {})
            hashes, first = ngram_hashes(words, length)
            for key, start, text in zip(hashes.tolist(), first.tolist(), words.texts[first].tolist(), strict=True):
                if lengths[text] == length:
                    name = items[text][0]
                    names = found.setdefault(key, {}).setdefault(spelled(data, words, start, length), set())
                    names.update([] if name is None else [str(name)])
        self.filters = {}
        for length, found in self.windows.items():
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[np.fromiter(found, np.uint64, len(found)) >> np.uint64(64 - _FILTER_BITS)] = True
            self.filters[length] = bits

    def hits(self, data: np.ndarray, words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and item names of every window that occurs."""
        for length, found in self.windows.items():
            hashes, first = ngram_hashes(words, length)
            near = self.filters[length][hashes >> np.uint64(64 - _FILTER_BITS)]
            for key, start in zip(hashes[near].tolist(), first[near].tolist(), strict=True):
                if key in found and (names := found[key].get(spelled(data, words, start, length))) is not None:
                    yield start, length, names


def spelled(data: np.ndarray, words, start: int, length: int) -> bytes:
    """The words of a window in lower case, a blank between them."""
    return b" ".join(
        data[a:b].tobytes().lower()
        for a, b in zip(words.starts[start : start + length], words.ends[start : start + length], strict=True)
    )


def benchmark_blocks(
    benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int
) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark's rows in blocks of at most ``block_bytes`` of text, or one longer item."""
    block, size = [], 0
    for name, text in benchmark.select(quoted(item_col), quoted(text_col)).toLocalIterator():
        more = len(text or "") * 4
        if block and size + more > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += more
    if block:
        yield block


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    min_share: float = 0.05,
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    A window is ``window_words`` consecutive words of an item, or all words of
    a shorter item. ``n_words`` and ``n_hit`` count the document's words and
    those inside an occurring window, ``hit_words`` numbers the latter from 0,
    ``items`` names the items whose windows occur, sorted as strings, and
    ``contaminated`` tells whether hit words make up at least ``min_share``
    of all. A NULL or wordless text has no words and is clean; an item without
    a name marks words but is not listed; an empty benchmark marks nothing.
    Existing columns with these names are replaced.
    """
    columns = docs.columns if keep is None else keep
    context, result, further = docs.sparkSession.sparkContext, docs, False
    blocks = benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)
    block = next(blocks, [])
    while (following := next(blocks, None)) is not None:
        # Written out before the next block is made, so that only one is held at a time.
        sent = context.broadcast(WindowSet(block, window_words))
        result = materialize(_scan(result, sent, text_col, docs.columns, min_share, further))
        sent.destroy()
        block, further = following, True
    return _scan(result, context.broadcast(WindowSet(block, window_words)), text_col, columns, min_share, further)


def _scan(docs: DataFrame, sent, text_col: str, keep: list[str], min_share: float, further: bool) -> DataFrame:
    """Scan the texts for one block of windows, adding to what earlier blocks found."""
    new = {f.name for f in FIELDS}
    keep = [c for c in keep if c.lower() not in new]
    source = docs
    if further:
        source = docs.withColumn("__found", F.struct("hit_words", "items"))
        keep = [*keep, "__found"]

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(data, offsets, RULE)
        texts, n = words.texts, len(offsets) - 1
        items: list[set[str]] = [set() for _ in range(n)]
        hits = list(sent.value.hits(data, words))
        first = np.array([h[0] for h in hits], np.int64)
        for text, (_, _, names) in zip(texts[first].tolist(), hits, strict=True):
            items[text] |= names
        hit = covered(first, np.array([h[1] for h in hits], np.int64), len(words.hashes))
        if further:
            for k, found in enumerate(rows.column("__found").to_pylist()):
                hit[words.bounds[k] + np.array(found["hit_words"], np.int64)] = True
                items[k] |= set(found["items"])
        where = np.flatnonzero(hit)
        n_hit = np.bincount(texts[where], minlength=n)
        numbers = (where - words.bounds[texts[where]]).astype(np.int32)
        flat = [0, *np.cumsum(n_hit).tolist()]
        return [
            pa.array(words.counts.astype(np.int64)),
            pa.array(n_hit.astype(np.int64)),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.array((n_hit > 0) & (n_hit / np.maximum(words.counts, 1) >= min_share)),
            pa.ListArray.from_arrays(pa.array(flat, pa.int32()), pa.array(numbers)),
        ]

    result = map_texts(source, compute, FIELDS, text_col, keep)
    return result.drop("__found") if further else result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, unchanged (see ``mark_contamination``)."""
    marked = mark_contamination(docs.withColumn("__row", F.struct("*")), benchmark, text_col, keep=["__row"], **options)
    return marked.where(~F.col("contaminated")).select("__row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with every benchmark passage cut out of the text.

    A passage goes from the first to the last byte of each run of hit words;
    what stands around it stays as it is. A NULL text stays NULL.
    """
    marked = mark_contamination(docs.withColumn("__row", F.struct("*")), benchmark, text_col, keep=["__row", text_col], **options)

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(data, offsets, RULE)
        drop = np.zeros(len(data) + 1, np.int64)
        for k, numbers in enumerate(rows.column("hit_words").to_pylist()):
            runs = np.split(np.array(numbers, np.int64), np.flatnonzero(np.diff(numbers) > 1) + 1) if numbers else []
            for run in runs:
                drop[words.starts[words.bounds[k] + run[0]]] += 1
                drop[words.ends[words.bounds[k] + run[-1]]] -= 1
        stay = np.cumsum(drop[:-1]) == 0
        texts = [data[a:b][stay[a:b]].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array(texts, pa.string())]

    cut = map_texts(marked, compute, [T.StructField("__cut", T.StringType())], text_col, ["__row", "hit_words"])
    return cut.select(
        *[
            F.when(F.col("__row")[c].isNotNull(), F.col("__cut")).alias(c) if c == text_col else F.col("__row")[c].alias(c)
            for c in docs.columns
        ]
    )


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: how much of it stands in ``benchmark``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = mark_contamination(docs, benchmark, keep=["doc_id"])
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
