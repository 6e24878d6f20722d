"""Questions about hashes that the batches of a corpus ask each other.

To learn how often each n-gram stands in all documents, shuffling one row per
n-gram would move far more than the texts themselves. Here each batch of
documents sends its distinct hashes as packed arrays, one per range of hashes;
a task per range compares them and answers each batch with an equally long
array. A batch works out its hashes again when the answers are in, so they
never carry document ids or places, and an n-gram that a third of all documents
share arrives once per batch only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.text_arrays import Words, WordRule, hash_words, quoted, text_chunks

# Bits kept of a hash within its range where rare mix-ups do no harm.
SHORT_BITS = 28
# Hashes compared at once by a task that answers.
SLICE_KEYS = 1_000_000

REQUEST = "range int, batch int, keys binary, notes binary"
ANSWER = "batch int, range int, step int, answers binary"


def deal_batches(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """The documents dealt into batches (``batch``, ``id``, ``text``), and the number of hash ranges.

    Id and text length choose the batch, or the whole text where there is no id,
    so that rows without id, or with one repeated id, spread out. Both numbers
    follow ``spark.sql.shuffle.partitions``; there is one request for each batch
    and range, as there is one block in a shuffle. Later steps group by ``batch``
    again and reuse this one shuffle of the texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key, text = docs[quoted(id_col)], docs[quoted(text_col)]
    spread = F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key, F.octet_length(text)))
    rows = docs.select(F.pmod(spread, F.lit(2 * parts)).cast("int").alias("batch"), key.alias("id"), text.alias("text"))
    return rows.repartition(parts, "batch"), max(1, parts // 2)


def batch_words(table: pa.Table, rule: WordRule) -> tuple[list[int | None], Words]:
    """Ids and hashed words of a batch, by ascending id. Word places in bytes are left out."""
    table = table.sort_by("id")
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in table.to_batches():
        for _, data, offsets in text_chunks(batch, "text"):
            words = hash_words(data, offsets, rule)
            hashes.append(words.hashes)
            counts.append(words.counts)
    none = np.zeros(0, np.int64)
    return table.column("id").to_pylist(), Words(np.concatenate(hashes), none, none, np.cumsum(np.concatenate(counts)))


def shortened(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The leading bits of the hashes: enough for the range and ``SHORT_BITS`` within it."""
    return hashes >> np.uint64(64 - SHORT_BITS - ranges.bit_length()) << np.uint64(64 - SHORT_BITS - ranges.bit_length())


def pack(values: np.ndarray) -> bytes:
    """Ascending whole numbers as differences, all first bytes first, so that they compress."""
    steps = np.diff(values, prepend=values[:1] * 0)
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0]
    return np.cumsum(steps, dtype=np.uint64)


def requests(batch: int, keys: np.ndarray, notes: np.ndarray, ranges: int) -> pa.Table:
    """One row per hash range with the batch's ascending ``keys`` and a note on each."""
    edges = _range_edges(keys, ranges)
    full = np.flatnonzero(np.diff(edges))
    low_bits = int(np.bitwise_or.reduce(keys)) if len(keys) else 0
    shift = np.uint64(max((low_bits & -low_bits).bit_length() - 1, 0))
    return pa.table(
        {
            "range": pa.array(full, pa.int32()),
            "batch": pa.array([batch] * len(full), pa.int32()),
            "keys": pa.array([bytes([int(shift)]) + pack(keys[edges[k] : edges[k + 1]] >> shift) for k in full], pa.binary()),
            "notes": pa.array([notes[edges[k] : edges[k + 1]].tobytes() for k in full], pa.binary()),
        }
    )


def _range_edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range begins in ascending keys, and their number."""
    number = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return np.searchsorted(number, np.arange(ranges + 1, dtype=np.uint64))


def answer(asked: DataFrame, step: int, note_type: type, combine: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer the requests of all batches, range by range.

    ``combine`` gets the number of distinct keys as an array of them, for each
    entry the number of its key, and each entry's note, and returns one byte
    per entry.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [unpack(k[1:]) << np.uint64(k[0]) for k in table.column("keys").to_pylist()]
        notes = [np.frombuffer(n, note_type) for n in table.column("notes").to_pylist()]
        each = [np.empty(len(k), np.uint8) for k in keys]
        # Worked out slice by slice of the range, which bounds the memory for sorting.
        low, high = int(min(k[0] for k in keys)), int(max(k[-1] for k in keys)) + 1
        slices = -(-sum(map(len, keys)) // SLICE_KEYS)
        starts = [0] * len(keys)
        for n in range(1, slices + 1):
            edge = np.uint64(low + (high - low) * n // slices - 1)
            ends = [int(np.searchsorted(k, edge, side="right")) for k in keys]
            cuts = [slice(a, b) for a, b in zip(starts, ends, strict=True)]
            distinct, which = np.unique(np.concatenate([k[c] for k, c in zip(keys, cuts, strict=True)]), return_inverse=True)
            if len(distinct):
                answers = combine(distinct, which, np.concatenate([x[c] for x, c in zip(notes, cuts, strict=True)])).astype(np.uint8)
                for own, cut, part in zip(each, cuts, np.split(answers, np.cumsum([c.stop - c.start for c in cuts])[:-1]), strict=True):
                    own[cut] = part
            starts = ends
        return pa.table(
            {
                "batch": table.column("batch"),
                "range": table.column("range"),
                "step": pa.array([step] * len(each), pa.int32()),
                "answers": pa.array([x.tobytes() for x in each], pa.binary()),
            }
        )

    return asked.groupBy("range").applyInArrow(run, ANSWER)


def answers_of(table: pa.Table, step: int) -> np.ndarray:
    """A batch's answers of one step, in the order of its ascending keys."""
    rows: Iterable[dict] = table.select(["range", "step", "answers"]).to_pylist()
    parts = [r["answers"] for r in sorted((r for r in rows if r["step"] == step), key=lambda r: r["range"])]
    return np.frombuffer(b"".join(parts), np.uint8)
