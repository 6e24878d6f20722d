"""Conversations as training text, with the places that a model shall learn from.

All turns of a batch are laid out at once: the lengths of control strings, roles
and texts give each piece's place in the output, and one scatter per kind of
piece copies it into a single preallocated buffer, which becomes the text column.

The turns of a conversation meet in one task, which takes them in order and
holds a few megabytes at a time. Conversations with very many turns are shared
by several tasks. Large ones of both kinds come in parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starflow.llm.text_arrays import CHUNK_BYTES, quoted, ragged, text_bytes, text_chunks

# A turn is OPEN, role, SEPARATOR, text, CLOSE. Within roles and texts each "<|", with any number of
# backslashes between the two signs, gets one backslash more: control strings stand between texts only.
OPEN, SEPARATOR, CLOSE = "<|turn|>", "<|says|>", "<|end|>\n"
LEARN_ROLES = ("assistant",)
PART_BYTES = 4 * CHUNK_BYTES
# Turns from which on several tasks share a conversation. The ids of such conversations go to
# every executor: at most one for so many rows of the table.
LONG_TURNS = 100_000

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


# ------------------------------------------------------------------ layout


def escape_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bars that need one backslash more before them: those of each ``<|`` within one text."""
    bars = np.flatnonzero(data == ord("|"))
    if not len(bars):
        return bars
    other = np.maximum.accumulate(np.where(data == ord("\\"), -1, np.arange(len(data))))
    before = np.where(bars > 0, other[bars - 1], -1)
    same_text = before >= offsets[np.searchsorted(offsets, bars, side="right") - 1]
    return bars[same_text & (data[before] == ord("<"))]


def lay_out(roles: tuple[np.ndarray, np.ndarray], texts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The formatted turns end to end, and where each of a turn's five pieces ends.

    ``roles`` and ``texts`` hold the bytes of all turns end to end and the offset of each.
    """
    signs = {place: np.frombuffer(sign.encode(), np.uint8) for place, sign in ((0, OPEN), (2, SEPARATOR), (4, CLOSE))}
    contents, sizes = {1: roles, 3: texts}, {place: len(sign) for place, sign in signs.items()}
    places = {}  # of all bytes of the contents, with the backslashes put in before them
    for piece, (data, offsets) in contents.items():
        marks = np.zeros(len(data) + 1, np.int64)
        marks[escape_places(data, offsets)] = 1
        places[piece] = np.arange(len(data) + 1) + np.cumsum(marks)
        sizes[piece] = np.diff(places[piece][offsets] - marks[offsets])
    ends = np.cumsum(np.stack(np.broadcast_arrays(*[sizes[piece] for piece in range(5)]), 1)).reshape(-1, 5)
    out = np.full(ends[-1, -1], ord("\\"), np.uint8)
    for piece, sign in signs.items():
        out[ends[:, piece, None] - len(sign) + np.arange(len(sign))] = sign
    for piece, (data, offsets) in contents.items():
        begins = np.cumsum(sizes[piece]) - sizes[piece]
        out[places[piece][:-1] + np.repeat(ends[:, piece] - sizes[piece] - begins, np.diff(offsets))] = data
    return out, ends


def conversation_starts(ids: pa.ChunkedArray) -> np.ndarray:
    """The rows at which another conversation than the row before begins."""
    numbers = ids.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def whole_conversations(batches: Iterable[pa.RecordBatch], part_bytes: int) -> Iterator[pa.Table]:
    """The rows again, cut where conversations end, or within one after ``part_bytes`` of text."""
    held = None
    for batch in batches:
        for rows, _, _ in text_chunks(batch, "text", part_bytes):
            table = pa.Table.from_batches([rows] if held is None else [*held.to_batches(), rows])
            end = int(conversation_starts(table["id"])[-1])
            if table["text"].slice(end).nbytes >= part_bytes:
                end = table.num_rows
            if end:
                yield table.slice(0, end)
            held = table.slice(end) if end < table.num_rows else None
    if held is not None:
        yield held


def format_rows(turns: DataFrame, learn_roles: tuple[str, ...], part_bytes: int) -> DataFrame:
    """Format ``id``, ``turn``, ``role`` and ``text`` within each partition, in order."""
    order = ["id", "turn", "role", "text"]
    ordered = turns.sortWithinPartitions(*order).select("id", F.monotonically_increasing_id().alias("part"), "role", "text")
    schema = T.StructType(
        [*ordered.schema[:2], T.StructField("text", T.StringType()), T.StructField("learn", T.ArrayType(SPAN))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_conversations(batches, part_bytes):
            out, ends = lay_out(text_bytes(table["role"]), text_bytes(table["text"]))
            first = conversation_starts(table["id"])
            bounds = np.append(np.where(first > 0, ends[first - 1, 4], 0), len(out))
            learn = np.flatnonzero(pc.is_in(table["role"], pa.array(learn_roles, pa.string())).to_numpy())
            owner = np.searchsorted(first, learn, side="right") - 1
            characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80, dtype=np.int32)]).astype(np.int32)
            spans = [characters[ends[learn, place]] - characters[bounds[owner]] for place in (2, 3)]
            texts = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)]
            columns = [
                *[table[name].take(pa.array(first)).combine_chunks() for name in ("id", "part")],
                pa.Array.from_buffers(pa.string(), len(first), texts),
                ragged(pa.StructArray.from_arrays(spans, SPAN.names), np.bincount(owner, minlength=len(first))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ordered.mapInArrow(run, schema)


# ------------------------------------------------------------------ conversations


def deal_turns(
    conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, long_turns: int
) -> tuple[DataFrame, DataFrame]:
    """The turns dealt over tasks: conversations that one task has whole, and long ones that several share."""
    names = {"id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    turns = conversations.select(*[conversations[quoted(column)].alias(name) for name, column in names.items()])
    counts = turns.groupBy(F.col("id").alias("long_id")).count()
    long = F.broadcast(counts.where(F.col("count") >= long_turns).select("long_id"))
    is_long = turns["id"].eqNullSafe(long["long_id"])
    return turns.join(long, is_long, "left_anti").repartition("id"), turns.join(long, is_long, "left_semi").repartitionByRange("id", "turn")


def format_chats(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_roles: tuple[str, ...] = LEARN_ROLES,
    part_bytes: int = PART_BYTES,
    long_turns: int = LONG_TURNS,
) -> DataFrame:
    """One training text per conversation: ``id_col``, ``part``, ``text`` and ``learn``.

    ``learn`` lists the first and end character of each text that a role of
    ``learn_roles`` says, the loss mask. ``read_turns`` gives roles and texts back.
    Conversations with more than ``part_bytes`` of text may have several rows, and
    those with ``long_turns`` turns do; ``part`` ascends in reading order.

    Turns with equal or no numbers are ordered by role and text; those without
    number come first. Repeated rows stay. A NULL role or text counts as empty.
    Turns without id are one conversation. Other columns are left out.
    """
    parts = [format_rows(t, learn_roles, part_bytes) for t in deal_turns(conversations, id_col, turn_col, role_col, text_col, long_turns)]
    return parts[0].unionAll(parts[1]).withColumnRenamed("id", id_col)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    for turn in text.split(OPEN)[1:]:
        role, _, said = turn.removesuffix(CLOSE).partition(SEPARATOR)
        yield unescape(role), unescape(said)


SUMMARY = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _summary(parts: Iterable[tuple]) -> tuple:
    turns, learnt, n_turns, n_learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for _, text, spans in parts:
        size += len(text)
        for role, said in read_turns(text):
            turns.update(f"{role}\n{said}\n".encode())
            n_turns += 1
        for span in spans:
            said = unescape(text[span["start"] : span["end"]])
            learnt.update(said.encode())
            n_learnt += len(said)
    return n_turns, turns.hexdigest(), n_learnt, learnt.hexdigest(), size


def read_back(parts: DataFrame) -> DataFrame:
    """Summary of formatted conversations whose parts follow each other within a partition."""
    schema = T.StructType([parts.schema["id"], *T.StructType.fromDDL(SUMMARY)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        found = ((key, *_summary(parts)) for key, parts in groupby(rows, key=itemgetter(0)))
        for some in batched(found, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return parts.select("id", "text", "learn").mapInArrow(run, schema)


def summarise_chats(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_roles: tuple[str, ...] = LEARN_ROLES,
    part_bytes: int = PART_BYTES,
    long_turns: int = LONG_TURNS,
) -> DataFrame:
    """Format all conversations, read them back, and return a row for each one.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn,
    ``loss_chars`` and ``loss_sha256`` all text under the loss mask, as it was
    said. ``formatted_chars`` is the length of the training text.
    Options as in ``format_chats``. Only long conversations are moved again
    after formatting, since a digest needs all of their parts in order.
    """
    dealt = deal_turns(conversations, id_col, turn_col, role_col, text_col, long_turns)
    whole, shared = (format_rows(turns, learn_roles, part_bytes) for turns in dealt)
    return read_back(whole).unionAll(read_back(shared.repartition("id").sortWithinPartitions("id", "part"))).withColumnRenamed("id", id_col)
