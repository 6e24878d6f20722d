"""Quality classifier: logistic regression on hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of
weights. The weights are learnt with follow-the-regularised-leader updates on
a bounded sample of labelled documents: the sample is dealt into a few shards,
each trained in a task of its own, and the shards' models are averaged. Scoring
is a sparse dot product per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.text_arrays import (
    ASCII_ALPHANUMERIC,
    WHITE_SPACE,
    WordRule,
    hash_words,
    map_texts,
    ngram_hashes,
    quoted,
    text_chunks,
)

# Documents learnt from at most: those with the smallest hashes of their ids.
SAMPLE_DOCS = 12_000
SHARDS = 6
WEIGHT_BITS = 18
THRESHOLD = 0.3


def _word_classes() -> np.ndarray:
    """Letters and digits (1) and runs of punctuation (2) are words of their own."""
    classes = np.full(256, 2, np.uint8)
    classes[list(ASCII_ALPHANUMERIC)] = 1
    classes[128:] = 1
    classes[list(WHITE_SPACE)] = 0
    return classes


RULE = WordRule(_word_classes(), lower=False)


REPEAT_DISTANCE = 4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight number of every word and word pair, and the text each stands in.

    A word that stood up to ``REPEAT_DISTANCE`` places earlier in its text also
    counts as a pair "same word again", whatever the word: looping text shows
    by that even where its words were never learnt.
    """
    words = hash_words(data, offsets, RULE)
    pairs, first = ngram_hashes(words, 2)
    shift = np.uint64(64 - WEIGHT_BITS)
    slots, texts = [words.hashes >> shift, pairs >> shift], [words.texts, words.texts[first]]
    for distance in range(1, REPEAT_DISTANCE + 1):
        again = (words.hashes[distance:] == words.hashes[:-distance]) & (texts[0][distance:] == texts[0][:-distance])
        texts.append(texts[0][distance:][again])
        slots.append(np.full(len(texts[-1]), distance, np.uint64))
    return np.concatenate(slots).astype(np.int64), np.concatenate(texts)


def train_shard(examples: list[tuple[np.ndarray, int]], passes: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights learnt from ``(slots, label)`` examples, one update each per pass.

    The last weight is the intercept. Each update moves the accumulated
    gradients of the example's own slots only.
    """
    z = np.zeros((1 << WEIGHT_BITS) + 1)
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    prepared = []
    for slots, label in examples:
        at, counts = np.unique(slots, return_counts=True)
        values = np.append(counts / np.sqrt(max(len(slots), 1)), 1.0)
        prepared.append((np.append(at, len(z) - 1), values, label))
    for _ in range(passes):
        for at, values, label in prepared:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            squares = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    return weights(slice(None))


def train(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
    passes: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.1,
) -> np.ndarray:
    """Learn the weights from at most ``sample_docs`` labelled documents.

    ``learn_from`` is a condition on the rows of ``labels``. Rows without id
    or label are left out; an id that is labelled twice counts once, with its
    smaller label. Without any labelled document all weights are 0, which
    scores every text 0.5.
    """
    key = labels[quoted(id_col)]
    rows = labels if learn_from is None else labels.where(learn_from)
    known = rows.where(key.isNotNull() & labels[quoted(label_col)].isNotNull())
    sample = (
        known.groupBy(key.alias("__id"))
        .agg(F.min(quoted(label_col)).cast("int").alias("label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(sample_docs)
    )
    texts = docs.select(docs[quoted(id_col)].alias("__id"), docs[quoted(text_col)].alias("text"))
    # The sample's size is bounded by ``sample_docs``, so it can go to every executor.
    examples = texts.join(F.broadcast(sample), "__id").withColumn("shard", F.pmod(F.xxhash64("__id"), F.lit(SHARDS)))

    def learn(table: pa.Table) -> pa.Table:
        found = []
        for batch in table.sort_by("__id").combine_chunks().to_batches():
            for part, data, offsets in text_chunks(batch, "text"):
                slots, texts = features(data, offsets)
                order = np.argsort(texts, kind="stable")
                each = np.split(slots[order], np.searchsorted(texts[order], np.arange(1, part.num_rows)))
                found += zip(each, part.column("label").to_pylist(), strict=True)
        weights = train_shard(found, passes, alpha, beta, l1, l2)
        return pa.table({"docs": [len(found)], "weights": [weights.astype(np.float32).tobytes()]})

    models = examples.groupBy("shard").applyInArrow(learn, "docs long, weights binary").collect()
    total = np.zeros((1 << WEIGHT_BITS) + 1)
    for model in sorted(models, key=lambda m: bytes(m.weights)):
        total += model.docs * np.frombuffer(model.weights, np.float32)
    return (total / max(sum(m.docs for m in models), 1)).astype(np.float32)


def add_scores(
    docs: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is of good quality.

    Only the text counts. A NULL, empty or blank text gets the score of the
    intercept alone. An existing column ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        slots, texts = features(data, offsets)
        n = len(offsets) - 1
        sums = np.bincount(texts, sent.value[slots], n) / np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1))
        return [pa.array(1 / (1 + np.exp(-np.clip(sums + sent.value[-1], -35, 35))))]

    return map_texts(docs, compute, [T.StructField("score", T.DoubleType())], text_col, keep)


def held_out(id_col: Column) -> Column:
    """A fifth of all ids, chosen by checksum and never learnt from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 5 == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score of at least ``threshold``, unchanged."""
    weights = train(docs, labels, ~held_out(labels["doc_id"]))
    scored = add_scores(docs.withColumn("__row", F.struct("*")), weights, keep=["__row"])
    return scored.where(F.col("score") >= threshold).select("__row.*")


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = add_scores(docs, train(docs, labels, ~held_out(labels["doc_id"])), keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
