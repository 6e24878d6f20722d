"""BPE encoding by speculation: greedy longest matches, verified pair by pair.

For each distinct pre-token the longest token that fits is taken again and
again from the left. Such a proposal is the exact encoding if every token
encodes to itself and no merge could ever have joined two neighbours across
their border. That is checked for all neighbouring pairs of a batch at once;
only pre-tokens with a failing pair, and very long ones, go through exact merging.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starflow.llm.pretokens import NO_RANK, Vocabulary, cut, vocabulary_path
from starflow.llm.text_arrays import CHUNK_BYTES, map_texts, mix, ragged, spread, text_bytes
from starflow.llm.token_counts import merge_all, new_symbols

REMEMBERED_TOKENS = 2_000_000  # tokens of pre-tokens met before; all are forgotten when there are more
_FILTER_BITS = 22
# In longer pre-tokens some pair all but surely fails, so they are merged exactly at once.
LONG_BYTES = 200

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2F
_powers: list[np.ndarray] = []


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


class Codec:
    """Encodes and decodes texts, remembering the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        data, offsets = text_bytes(pa.array([t.decode("latin-1") for t in vocabulary.tokens]))
        raw = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        lengths = np.array([len(t) for t in vocabulary.tokens], np.int64)
        ends = np.cumsum(lengths)
        powers, inverse = _base_powers(len(raw) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * powers[:-1], dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[ends - lengths]) * inverse[ends - lengths])
        # Only tokens that encode to themselves are proposed.
        tokens, counts = merge_all(vocabulary.byte_ids[raw], lengths, vocabulary)
        single = counts == 1
        single[single] = tokens[np.cumsum(counts)[single] - 1] == np.flatnonzero(single)
        single[list(vocabulary.special.values())] = False
        usable = np.flatnonzero(single)
        order = usable[np.argsort(hashes[usable])]
        self.token_hashes, self.token_ids = hashes[order], order.astype(np.int32)
        self.longest = int(lengths[usable].max())
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.token_hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}  # pre-token: its number
        self.encoded = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of byte ranges: tokens end to end, and the range of each."""
        powers, inverse = _base_powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers, out=sums[1:])
        at, open_ranges = starts.copy(), np.flatnonzero(starts < ends)
        tokens, ranges = [np.zeros(0, np.int32)], [open_ranges[:0]]
        while len(open_ranges):
            here, room = at[open_ranges], (ends - at)[open_ranges]
            best, width = np.full(len(here), -1, np.int32), np.ones(len(here), np.int64)
            for length in range(1, min(self.longest, int(room.max())) + 1):
                fits = np.flatnonzero(room >= length)
                begin = here[fits]
                hashes = mix((sums[begin + length] - sums[begin]) * inverse[begin])
                near = self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]
                fits, hashes = fits[near], hashes[near]
                slot = np.minimum(np.searchsorted(self.token_hashes, hashes), len(self.token_hashes) - 1)
                hit = self.token_hashes[slot] == hashes
                best[fits[hit]], width[fits[hit]] = self.token_ids[slot[hit]], length
            tokens.append(best)
            ranges.append(open_ranges)
            at[open_ranges] += width
            open_ranges = open_ranges[at[open_ranges] < ends[open_ranges]]
        tokens, ranges = np.concatenate(tokens), np.concatenate(ranges)
        order = np.argsort(ranges, kind="stable")
        return tokens[order], ranges[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether exact merging leaves a border between each two tokens.

        Both tokens grow from bytes. The parts that meet at the border at any
        time are the last parts of the left and the first parts of the right
        token; a merge of the two that comes before either of them grows
        further would cross the border. The parts are walked from the whole
        tokens back to the bytes, each time undoing the later merge.
        """
        parts, made_at = self.vocabulary.parts, self.vocabulary.made_at
        fine = np.ones(len(left), bool)
        a, b, still = left.astype(np.int64), right.astype(np.int64), np.arange(len(left))
        until = np.full(len(left), int(NO_RANK), np.int64)  # rank at which this meeting ends
        by_left = np.zeros(len(left), bool)
        while len(still):
            rank = self.vocabulary.ranks(a, b)
            # At equal rank the leftmost pair merges first: the left token's own merge
            # comes before one across the border, and that before the right token's.
            crosses = (rank != NO_RANK) & ((rank < until) | (rank == until) & ~by_left)
            fine[still[crosses]] = False
            go = ~crosses & ((made_at[a] >= 0) | (made_at[b] >= 0))
            a, b, still = a[go], b[go], still[go]
            by_left = made_at[a] > made_at[b]
            tie = made_at[a] == made_at[b]  # the same token twice: the left one was made first
            until = np.maximum(made_at[a], made_at[b])
            by_left &= ~tie
            a, b = np.where(by_left, parts[a, 1], a), np.where(by_left, b, parts[b, 0])
        return fine

    def encode_pieces(self, data: np.ndarray, pieces, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the chosen pre-tokens end to end, and their numbers."""
        starts, ends = pieces.starts[chosen], pieces.ends[chosen]
        failing = ends - starts > LONG_BYTES
        tokens, owner = self.propose(data, np.where(failing, ends, starts), ends)
        failing[owner[tokens < 0]] = True
        inner = np.flatnonzero((owner[1:] == owner[:-1]) & (tokens[1:] >= 0) & (tokens[:-1] >= 0))
        pairs, which = np.unique(tokens[inner].astype(np.int64) << 32 | tokens[inner + 1], return_inverse=True)
        fine = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failing[owner[inner[~fine[which]]]] = True
        again = np.flatnonzero(failing)
        merged, counts = merge_all(*new_symbols(data, pieces, chosen[again], self.vocabulary), self.vocabulary)
        stay = ~failing[owner]
        tokens = np.concatenate([tokens[stay], merged])
        owner = np.concatenate([owner[stay], np.repeat(again, counts)])
        order = np.argsort(owner, kind="stable")
        return tokens[order].astype(np.int32), np.bincount(owner, minlength=len(chosen))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and their number per text."""
        pieces = cut(data, offsets, self.vocabulary)
        distinct, first, which = pieces.distinct(data)
        if len(self.encoded) > REMEMBERED_TOKENS:
            self.forget()
        numbers = np.array([self.known.get(piece, -1) for piece in distinct], np.int64)
        new = np.flatnonzero((numbers < 0) & (pieces.special[first] < 0))
        if len(new):
            tokens, counts = self.encode_pieces(data, pieces, first[new])
            numbers[new] = len(self.bounds) - 1 + np.arange(len(new))
            self.known.update(zip([distinct[k] for k in new.tolist()], numbers[new].tolist(), strict=True))
            self.encoded = np.concatenate([self.encoded, tokens])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
        number = numbers[which]
        plain = pieces.special < 0
        counts = np.ones(len(number), np.int64)
        counts[plain] = (self.bounds[number + 1] - self.bounds[number])[plain]
        ids = np.empty(int(counts.sum()), np.int32)
        owner = np.repeat(plain, counts)
        ids[owner] = self.encoded[spread(self.bounds[number[plain]], counts[plain])]
        ids[~owner] = pieces.special[~plain]
        return ids, np.bincount(pieces.texts, counts, len(offsets) - 1).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some token ids; bytes that are no valid UTF-8 become U+FFFD."""
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in ids.tolist()]).decode("utf-8", errors="replace")


def _codec(sent, made: list[Codec]) -> Codec:
    """The codec of this Python process, made at first use."""
    if not made:
        made.append(Codec(sent.value))
    return made[0]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` to each document: exactly what the vocabulary's merges give.

    NULL and empty texts have no tokens. An existing column of that name is replaced.
    """
    sent, made = docs.sparkSession.sparkContext.broadcast(vocabulary), []

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        return [ragged(*_codec(sent, made).encode(data, offsets))]

    return map_texts(docs, compute, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], text_col, keep)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """Replace token ids by ``text``. NULL ids give an empty text."""
    sent, made = encoded.sparkSession.sparkContext.broadcast(vocabulary), []
    kept = [c for c in encoded.columns if c not in (ids_col, "text")]
    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            texts = [_codec(sent, made).decode(np.array(ids or [], np.int64)) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def check_round_trip(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each text; add the number of tokens and digests of ids and decoded text.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit numbers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    sent, made = docs.sparkSession.sparkContext.broadcast(vocabulary), []

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(sent, made)
        ids, counts = codec.encode(data, offsets)
        each = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
        return [
            pa.array(counts),
            pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in each]),
            pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in each]),
        ]

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
    return map_texts(docs, compute, fields, text_col, keep)


def document_round_trip(spark, tables_dir: str) -> DataFrame:
    """Token ids of every text of ``documents``, as digests, with the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return check_round_trip(docs, Vocabulary.load(vocabulary_path()), keep=["doc_id"])
