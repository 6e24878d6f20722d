"""Token counts by rank-synchronous merging.

The distinct pre-tokens of a batch are held as one flat array of symbols. In
each round every pre-token applies its own lowest-ranked merge, wherever that
pair stands in it, and all of them do so at once. The symbols left when no
merge applies are the tokens. Counts of pre-tokens met before are remembered.
A very long pre-token needs as many rounds as it has different pairs, so each of
its rounds only visits the places of the pair that is merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.pretokens import NO_RANK, PreTokens, Vocabulary, cut, vocabulary_path
from starflow.llm.text_arrays import map_texts, spread

CONTEXT_TOKENS = 1024
REMEMBERED = 400_000  # pre-tokens; all are forgotten when there are more
# Longer sequences are merged on their own, and not remembered.
LONG_SYMBOLS = 1000


def merge_long(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of one long sequence, in time that hardly grows faster than its length."""
    size = len(symbols)
    symbols, after, before = symbols.copy(), np.arange(1, size + 1), np.arange(-1, size - 1)
    ranks = np.full(size, NO_RANK)
    waiting: list[int] = []
    places: dict[int, list[np.ndarray]] = {}  # where each waiting rank stood when its pair arose

    def rank_pairs(at: np.ndarray) -> None:
        ranks[at] = NO_RANK
        at = at[after[at] < size]
        ranks[at] = vocabulary.ranks(symbols[at], symbols[after[at]])
        at = at[ranks[at] != NO_RANK]
        at = at[np.argsort(ranks[at], kind="stable")]
        for some in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1) if len(at) else []:
            rank = int(ranks[some[0]])
            if rank not in places:
                heapq.heappush(waiting, rank)
            places.setdefault(rank, []).append(some)

    rank_pairs(np.arange(size))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[ranks[at] == rank]
        if not len(at):
            continue
        at = at[every_second(after[at[:-1]] == at[1:])]
        gone = after[at]
        symbols[at], symbols[gone], ranks[gone] = vocabulary.merged[rank], -1, NO_RANK
        after[at] = after[gone]
        inner = after[at] < size
        before[after[at[inner]]] = at[inner]
        left = before[at]
        rank_pairs(np.union1d(at, left[left >= 0]))
    return symbols[symbols >= 0]


def every_second(joined: np.ndarray) -> np.ndarray:
    """Of pairs in order, those that can merge: ``joined`` tells which overlap the one before, as in a row of equal symbols."""
    count = np.arange(len(joined) + 1)
    run_start = np.maximum.accumulate(np.where(np.concatenate([[False], joined]), 0, count))
    return (count - run_start) % 2 == 0


def merge_all(symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of sequences of ``lengths`` symbols each, and their number per sequence."""
    counts = np.zeros(len(lengths), np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    owner = np.repeat(np.arange(len(lengths)), lengths)
    long = lengths > LONG_SYMBOLS
    if long.any():
        for number, end in zip(np.flatnonzero(long).tolist(), np.cumsum(lengths)[long].tolist(), strict=True):
            tokens = merge_long(symbols[end - lengths[number] : end], vocabulary)
            done.append((np.full(len(tokens), number), tokens))
        symbols, owner = symbols[~long[owner]], owner[~long[owner]]
    ranks = np.full(len(symbols), NO_RANK)
    if len(symbols) > 1:
        ranks[:-1] = np.where(owner[1:] == owner[:-1], vocabulary.ranks(symbols[:-1], symbols[1:]), NO_RANK)
    while len(symbols):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(first, len(owner)))
        lowest = np.minimum.reduceat(ranks, first)
        if (lowest == NO_RANK).any():
            ended = np.repeat(lowest == NO_RANK, sizes)
            done.append((owner[ended], symbols[ended]))
            symbols, owner, ranks = symbols[~ended], owner[~ended], ranks[~ended]
            first, sizes, lowest = None, sizes[lowest != NO_RANK], lowest[lowest != NO_RANK]
            if not len(symbols):
                break
        applies = ranks == np.repeat(lowest, sizes)
        at = np.flatnonzero(applies)
        at = at[every_second(np.diff(at) == 1)]
        symbols[at] = vocabulary.merged[ranks[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        place = np.cumsum(stay) - 1
        symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
        at = place[at]
        changed = np.concatenate([at, at[at > 0] - 1])
        changed = changed[changed < len(symbols) - 1]
        inner = owner[changed] == owner[changed + 1]
        ranks[at] = NO_RANK
        ranks[changed] = np.where(inner, vocabulary.ranks(symbols[changed], symbols[changed + 1]), NO_RANK)
    if not done:
        return symbols, counts
    owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.bincount(owner, minlength=len(lengths))


def new_symbols(data: np.ndarray, pieces: PreTokens, chosen: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen pre-tokens as symbols, end to end, and their lengths."""
    starts, lengths = pieces.starts[chosen], (pieces.ends - pieces.starts)[chosen]
    return vocabulary.byte_ids[data[spread(starts, lengths)]], lengths


class Counter:
    """Tokens per text, remembering the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, int] = {}

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pieces = cut(data, offsets, self.vocabulary)
        distinct, first, which = pieces.distinct(data)
        found = np.array([self.known.get(piece, 0) for piece in distinct], np.int64)
        found[pieces.special[first] >= 0] = 1
        new = np.flatnonzero(found == 0)
        if len(new):
            _, found[new] = merge_all(*new_symbols(data, pieces, first[new], self.vocabulary), self.vocabulary)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((distinct[k], n) for k, n in zip(new.tolist(), found[new].tolist(), strict=True) if len(distinct[k]) < LONG_SYMBOLS)
        return np.bincount(pieces.texts, found[which], len(offsets) - 1).astype(np.int64)


def add_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", limit: int = CONTEXT_TOKENS, keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No begin or end tokens are counted; special strings inside a text are one
    token each. NULL and empty texts have none. Existing columns with these
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counters: list[Counter] = []  # one per Python process, made at first use

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        if not counters:
            counters.append(Counter(sent.value))
        tokens = counters[0].count(data, offsets)
        return [pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)]

    fields = [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ]
    return map_texts(docs, compute, fields, text_col, keep)


def tokens_by_source(docs: DataFrame, vocabulary: Vocabulary, source_col: str = "source") -> DataFrame:
    """Documents, tokens and documents over the limit per source: what a training mix is planned with."""
    counted = add_token_counts(docs, vocabulary, keep=[source_col])
    return counted.groupBy(source_col).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n_tokens").alias("n_tokens"), F.count_if("over_limit").alias("over_limit")
    )


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every text of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return add_token_counts(docs, Vocabulary.load(vocabulary_path()), keep=["doc_id"])
