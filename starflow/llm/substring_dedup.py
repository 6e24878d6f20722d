"""Removal of passages that an earlier document already has.

Every document is cut into fixed, non-overlapping blocks of words, the anchors.
Each rolling window of the same length, in every document, is looked up among
them. A block is short enough for any repeat worth removing to hold a whole
one; so only places around a hit can belong to a repeat, and only these are
extended and compared word for word, by the hash of the full window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.batch_exchange import REQUEST, answer, answers_of, batch_words, deal_batches, requests, shortened
from starflow.llm.text_arrays import WHITE_SPACE, WordRule, Words, covered, hash_words, join_words, ngram_hashes, text_chunks

REPEAT_WORDS = 13
RULE = WordRule.between(WHITE_SPACE, lower=False)
ANCHORS, REPEATS = 1, 2


def _anchor_keys(words: Words, block: int, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short hashes of all rolling windows of ``block`` words, their first words, and which are blocks."""
    hashes, first = ngram_hashes(words, block)
    return shortened(hashes, ranges), first, (first - words.bounds[words.texts[first]]) % block == 0


def ask_anchors(table: pa.Table, block: int, ranges: int) -> pa.Table:
    """The batch's rolling windows; noted: whether one is a block (1), and whether it occurs again (2)."""
    _, words = batch_words(table, RULE)
    keys, _, is_block = _anchor_keys(words, block, ranges)
    distinct, counts = np.unique(keys, return_counts=True)
    notes = np.where(counts > 1, 2, 0).astype(np.uint8)
    notes[np.searchsorted(distinct, keys[is_block])] |= 1
    return requests(table.column("batch")[0].as_py(), distinct, notes, ranges)


def anchors_hit(distinct: np.ndarray, which: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """1 for windows that are a block somewhere and occur more than once."""
    blocks = np.bincount(which, notes & 1, len(distinct)) > 0
    return (blocks & (np.bincount(which, 1 + (notes >> 1), len(distinct)) > 1))[which]


def _extended(words: Words, answers: pa.Table, block: int, repeat: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the full windows that hold a hit anchor."""
    keys, first, _ = _anchor_keys(words, block, ranges)
    hit = answers_of(answers, ANCHORS).astype(bool)[np.searchsorted(np.unique(keys), keys)] if len(keys) else np.zeros(0, bool)
    sums = np.zeros(len(words.hashes) + 1, np.int64)
    sums[first[hit] + 1] = 1
    sums = np.cumsum(sums)
    hashes, first = ngram_hashes(words, repeat)
    near = sums[first + repeat - block + 1] > sums[first]
    return hashes[near], first[near]


def ask_repeats(table: pa.Table, answers: pa.Table, block: int, repeat: int, ranges: int) -> pa.Table:
    """The batch's full windows around hits, each with the smallest id of a document that has it."""
    ids, words = batch_words(table, RULE)
    hashes, first = _extended(words, answers, block, repeat, ranges)
    distinct, earliest = np.unique(hashes, return_index=True)
    owner = words.texts[first[earliest]]
    return requests(table.column("batch")[0].as_py(), distinct, _rank_ids(ids)[owner], ranges)


def _rank_ids(ids: list[int | None]) -> np.ndarray:
    """Ids as numbers to compare; a row without id comes after all others."""
    return np.array([np.iinfo(np.int64).max if i is None else i for i in ids], np.int64)


def seen_earlier(distinct: np.ndarray, which: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """1 where another batch has the same window in a document with a smaller id."""
    order = np.argsort(which, kind="stable")
    first = np.searchsorted(which[order], np.arange(len(distinct)))
    return np.minimum.reduceat(ids[order], first)[which] < ids


OUTPUT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType()),
    ]
)


def cut_repeats(table: pa.Table, answers: pa.Table, block: int, repeat: int, ranges: int) -> pa.Table:
    """Each document without the words of its repeats."""
    table = table.sort_by("id")
    ids, words = batch_words(table, RULE)
    hashes, first = _extended(words, answers, block, repeat, ranges)
    distinct, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    ranks = _rank_ids(ids)
    elsewhere = answers_of(answers, REPEATS).astype(bool)
    here = ranks[words.texts[first[earliest]]][which] < ranks[words.texts[first]]
    repeated = here | (elsewhere[which] if len(which) else here)
    gone = covered(first[repeated], repeat, len(words.hashes))
    removed = np.bincount(words.texts[gone], minlength=len(ids))
    kept, start = [], 0
    for batch in table.to_batches():
        for _, data, offsets in text_chunks(batch, "text"):
            part = hash_words(data, offsets, RULE)
            kept += join_words(data, offsets, part, ~gone[start : start + len(part.hashes)], RULE)
            start += len(part.hashes)
    return pa.table([pa.array(ids, pa.int64()), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())], names=OUTPUT.names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """Cut out every passage of ``repeat_words`` or more words that a document with a smaller id has too.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left with one blank between them. Passages are judged on the texts as given,
    so a copy of a copy goes too; repeats within one document stay. NULL and
    blank texts have no words. A row without id gives way to all others; rows
    with equal ids keep what they share with each other only.
    """
    block = (repeat_words + 1) // 2  # any repeat then holds one whole block
    dealt, ranges = deal_batches(docs, id_col, text_col)
    groups = lambda rows: rows.groupBy("batch")
    anchors = groups(dealt).applyInArrow(lambda t: ask_anchors(t, block, ranges), REQUEST)
    hits = answer(anchors, ANCHORS, np.uint8, anchors_hit)
    repeats = groups(dealt).cogroup(groups(hits)).applyInArrow(lambda t, a: ask_repeats(t, a, block, repeat_words, ranges), REQUEST)
    answers = hits.unionAll(answer(repeats, REPEATS, np.int64, seen_earlier))
    cut = groups(dealt).cogroup(groups(answers)).applyInArrow(lambda t, a: cut_repeats(t, a, block, repeat_words, ranges), OUTPUT)
    return cut.withColumnRenamed("id", id_col)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` when repeated passages are cut out."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
