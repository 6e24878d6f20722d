"""Similarity fingerprints of texts, made of their most improbable passages.

Every window of a text's bytes is ranked by how rare its entropy is in prose.
Windows that are the rarest of their surroundings often enough are the text's
features; they are hashed into a chain of Bloom filters of fixed size. Two
texts are alike as far as the filters of one are found among the filters of
the other. Equal texts have equal fingerprints on any machine and in any run.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starflow.llm.text_arrays import CHUNK_BYTES, map_texts, mix, quoted, text_chunks

WINDOW_BYTES = 32
NEIGHBOURHOOD = 32  # windows that compete for being the rarest
MIN_WINS = 8  # neighbourhoods that a feature must win
FILTER_BYTES = 256
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

# Entropy (bits per byte) of most windows of prose: the further from it, the rarer.
USUAL_ENTROPY = 3.6
LEAST_ENTROPY = 1.0  # below: runs of one or two characters, which say nothing

_SCALE = 1 << 20
_UNRANKED = np.int64(1) << 40


def _count_steps() -> np.ndarray:
    """How much ``c * log2(c)`` grows with the c-th equal byte of a window, as whole numbers."""
    c = np.arange(WINDOW_BYTES + 1, dtype=np.float64)
    total = np.zeros(WINDOW_BYTES + 1)
    total[1:] = c[1:] * np.log2(c[1:])
    return np.diff(np.round(total * _SCALE), prepend=0).astype(np.int64)


_STEPS = _count_steps()


def window_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the window beginning at each byte; a low rank is a rare entropy.

    The entropy moves from window to window by the byte that leaves and the
    byte that enters, so only their numbers of equals nearby are counted.
    """
    after = np.ones(len(data), np.uint8)
    before = np.ones(len(data), np.uint8)
    for gap in range(1, WINDOW_BYTES):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        after[:-gap] += same
        before[gap:] += same
    entering = np.concatenate([[0], np.cumsum(_STEPS[before])])
    leaving = np.concatenate([[0], np.cumsum(_STEPS[after])])
    sums = entering[WINDOW_BYTES:] - leaving[: len(data) - WINDOW_BYTES + 1]
    entropy = np.log2(WINDOW_BYTES) * _SCALE - sums // WINDOW_BYTES
    ranks = 8 * _SCALE - np.abs(entropy - USUAL_ENTROPY * _SCALE).astype(np.int64)
    return np.where(entropy < LEAST_ENTROPY * _SCALE, _UNRANKED, ranks)


def select_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of each text in reading order, and the text of each.

    A text shorter than a window is one feature as a whole; an empty one has none.
    """
    n, lengths = len(offsets) - 1, np.diff(offsets)
    # Room between the texts keeps the windows of one from competing with another's.
    room = WINDOW_BYTES + NEIGHBOURHOOD
    places = offsets[:-1] + room * np.arange(1, n + 1)
    padded = np.zeros(len(data) + room * (n + 1), np.uint8)
    for place, start, end in zip(places.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        padded[place : place + end - start] = data[start:end]
    ranks = np.full(len(padded), _UNRANKED)
    ranks[: len(padded) - WINDOW_BYTES + 1] = window_ranks(padded)
    last = np.maximum(lengths - WINDOW_BYTES + 1, 0)
    for place, windows, length in zip(places.tolist(), last.tolist(), lengths.tolist(), strict=True):
        ranks[place + windows : place + length + room] = _UNRANKED
    ranks[:room] = _UNRANKED
    keys = (ranks << 22) + np.arange(len(ranks)) if len(ranks) < 1 << 22 else _wide_keys(ranks)
    width = 1
    while width < NEIGHBOURHOOD:
        step = min(width, NEIGHBOURHOOD - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    winners = _places(keys, len(ranks))
    wins = np.bincount(winners, minlength=len(ranks))
    chosen = np.flatnonzero((wins >= MIN_WINS) & (ranks < _UNRANKED))
    eights = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[chosen].copy().view("<u8")
    hashes = np.zeros(len(chosen), np.uint64)
    for k in range(eights.shape[1]):
        hashes = mix(hashes + eights[:, k])
    owner = np.searchsorted(places, chosen, side="right") - 1
    short = np.flatnonzero((lengths > 0) & (np.bincount(owner, minlength=n) == 0))
    digests = [hashlib.sha256(data[offsets[k] : offsets[k + 1]].tobytes()).digest()[:8] for k in short]
    hashes = np.concatenate([hashes, np.frombuffer(b"".join(digests), "<u8")])
    owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def _wide_keys(ranks: np.ndarray) -> np.ndarray:
    """Keys for texts too long to hold rank and place in one number: the rank's order instead of itself."""
    order = np.argsort(ranks, kind="stable")
    keys = np.empty(len(ranks), np.int64)
    keys[order] = np.arange(len(ranks))
    return keys


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & ((1 << 22) - 1) if size < 1 << 22 else keys


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one row of bytes each."""
    hashes, owner = select_features(data, offsets)
    n = len(offsets) - 1
    counts = np.bincount(owner, minlength=n)
    first = np.concatenate([[0], np.cumsum(counts)])
    chains = -(-counts // FILTER_FEATURES)
    chain_start = np.concatenate([[0], np.cumsum(chains)])
    row = chain_start[owner] + (np.arange(len(hashes)) - first[owner]) // FILTER_FEATURES
    bits = np.zeros((int(chain_start[-1]), FILTER_BYTES * 8), bool)
    for k in range(BITS_PER_FEATURE):
        bits[row, ((hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BYTES * 8)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b] for a, b in zip(chain_start[:-1], chain_start[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How far the shorter fingerprint's filters are found in the longer one's, 0 to 1.

    The overlap of two filters is measured between what chance gives at most
    and what the emptier of the two allows. Two empty texts are alike (1), an empty and
    another one are not (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    n_few, n_many = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (few, many))
    total = 0.0
    for row, n in zip(few, n_few, strict=True):
        common = np.bitwise_count(many & row).sum(1, dtype=np.int64)
        most, share = np.minimum(n, n_many), np.maximum(n, n_many) / (FILTER_BYTES * 8)
        # Three standard deviations above the mean: few bits are easily found in a full filter.
        chance = np.minimum(most * share + 3 * np.sqrt(most * share * (1 - share)), most)
        total += float(np.max(np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1)))
    return total / len(few)


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as text (base64)."""
    return base64.b64encode(fingerprint.tobytes()).decode()


def add_fingerprints(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` to each document; NULL and empty texts have the empty string."""

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([written(x) for x in fingerprints(data, offsets)], pa.string())]

    return map_texts(docs, compute, [T.StructField("fingerprint", T.StringType())], text_col, keep)


# ------------------------------------------------------------------ neighbours


def _range_of(key: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` are below ``key``, searched in two steps."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts) - 1) + 1
    coarse, fine = F.lit(cuts[::step]), F.lit(cuts)
    before = F.greatest(F.size(F.filter(coarse, lambda cut: cut < key)) - 1, F.lit(0)) * step
    return before + F.size(F.filter(F.slice(fine, before + 1, F.lit(step)), lambda cut: cut < key))


def deal_with_next(docs: DataFrame, id_col: str) -> DataFrame:
    """Deal the rows by descending ``id_col`` into ranges, each followed by the next range's first row.

    The last range is followed by the very first row. So every row's successor
    stands behind it in its own partition, without a global sort. Adds
    ``__range`` and ``__borrowed`` (true for the row from the next range). One
    id per range reaches the driver. Rows with a NULL id come last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select((-docs[quoted(id_col)]).cast("long").alias("key"))
    shares = [k / parts for k in range(1, parts)]
    cuts = sorted(set(ids.agg(F.percentile_approx("key", shares, 100 * parts)).first()[0] or [])) if shares else []
    place = lambda key: F.when(key.isNull(), F.lit(len(cuts))).otherwise(_range_of(key, cuts))
    heads = ids.where("key is not null").groupBy(place(F.col("key")).alias("range")).agg(F.min("key").alias("key"))
    heads = sorted(heads.collect())
    borrowed = [(head.key, heads[k - 1].range) for k, head in enumerate(heads)]
    lent = docs.sparkSession.createDataFrame(borrowed, "__key long, __to int")
    keyed = docs.withColumn("__key", (-docs[quoted(id_col)]).cast("long"))
    own = F.struct(place(F.col("__key")).alias("range"), F.lit(False).alias("borrowed"))
    copy = F.struct(F.col("__to").alias("range"), F.lit(True).alias("borrowed"))
    # One row per range: never larger than the number of partitions.
    rows = keyed.join(F.broadcast(lent), "__key", "left").withColumn(
        "__copy", F.explode(F.when(F.col("__to").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    return (
        rows.withColumns({"__range": F.col("__copy.range"), "__borrowed": F.col("__copy.borrowed")})
        .drop("__copy", "__to")
        .repartitionByRange(parts, "__range")
        .sortWithinPartitions("__range", "__borrowed", F.col("__key").asc_nulls_last())
        .drop("__key")
    )


NEIGHBOUR_FIELDS = [
    T.StructField("n_chars", T.LongType()),
    T.StructField("edited_sha256", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("edited_fingerprint", T.StringType()),
    T.StructField("near_edited", T.DoubleType()),
    T.StructField("near_next", T.DoubleType()),
]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its fingerprint, and its likeness to the next document and to a half-edited copy.

    The next document is the one with the next smaller id, after the smallest
    the largest. The edited copy has the document's last half replaced by as
    many first characters of the next document (or all it has). NULL texts are
    empty; a row without id is compared with the one behind it or, if none is,
    with an empty text. A single document is its own next.
    """
    source = deal_with_next(docs.select(docs[quoted(id_col)].alias("id"), docs[quoted(text_col)].alias("text")), "id")
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType), *NEIGHBOUR_FIELDS])

    def prints(texts: list[str]) -> list[np.ndarray]:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
        return [x for _, data, offsets in text_chunks(column, 0, CHUNK_BYTES // 4) for x in fingerprints(data, offsets)]

    def compared(rows: list[tuple], following: tuple | None) -> pa.RecordBatch | None:
        """Results for ``rows``, each with its successor; ``following`` stands behind the last."""
        texts = [text for _, text, _, _ in rows]
        heirs = [*rows[1:], following or ("", "", None, False)]
        after = [heir[1] if heir[2] == row[2] else "" for row, heir in zip(rows, heirs, strict=True)]
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, after, strict=True)]
        own = prints([*texts, after[-1]])
        empty = own[0][:0]
        nexts = [x if heir[2] == row[2] else empty for x, row, heir in zip(own[1:], rows, heirs, strict=True)]
        changed = prints(edited)
        keep = [k for k, row in enumerate(rows) if not row[3]]
        if not keep:
            return None
        columns = [
            [rows[k][0] for k in keep],
            [len(texts[k]) for k in keep],
            [hashlib.sha256(edited[k].encode()).hexdigest() for k in keep],
            [written(own[k]) for k in keep],
            [written(changed[k]) for k in keep],
            [likeness(own[k], changed[k]) for k in keep],
            [likeness(own[k], nexts[k]) for k in keep],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in batches:
            for part, _, _ in text_chunks(batch, "text"):
                columns = [part.column(c).to_pylist() for c in ("id", "text", "__range", "__borrowed")]
                for key, text, place, borrowed in zip(*columns, strict=True):
                    row = (key, text or "", place, borrowed)
                    if size > CHUNK_BYTES:
                        if (made := compared(waiting, row)) is not None:
                            yield made
                        waiting, size = [], 0
                    waiting.append(row)
                    size += len(row[1])
        if waiting and (made := compared(waiting, None)) is not None:
            yield made

    return source.mapInArrow(run, schema)


def fingerprint_comparison(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, compared with an edited copy and the next document."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
