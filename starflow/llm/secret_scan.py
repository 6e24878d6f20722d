"""Detection of passwords, keys and tokens left in texts.

Fixed patterns find the plain cases. Every other candidate, a run of eight or
more letters, digits and signs that keys are made of, is judged with its
surroundings by a small character convolutional network. The network learns from
the patterns' own findings in all documents and from made-up secrets of other
forms, which are shown between what stands around ordinary words of the corpus.
Its threshold is set on held-out examples.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import cycle, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.text_arrays import ASCII_ALPHANUMERIC, map_texts, mix, text_chunks, text_column
from starflow.session import materialize

KINDS = ("assign", "access", "hex", "model")
PATTERNS = {
    "assign": re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
    ),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]{32,}"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}

CANDIDATE_BYTES = min(LEAST.values())
BEFORE, VALUE, AFTER = 16, 40, 8  # bytes that the network sees
SAMPLE_RUNS = 8_000  # of each label and kind
OTHER_PLACES = 4  # that each secret is also shown in
CAPITALS = 5  # one of so many ordinary runs is also shown in capitals
MADE_UP = 600  # secrets of each form
RECALL = 0.98  # share of held-out secrets to find at least
FALSE_SHARE = 0.0005  # share of held-out ordinary runs that may be taken for secrets, to find more
LEARN_WINDOWS = 16  # learnt from one run at most, spread over it; all are judged in a scan
SLICE_WINDOWS = 8_192  # made at once, which bounds the memory for very long texts

_VALUE_BYTES = np.zeros(256, bool)
_VALUE_BYTES[list(ASCII_ALPHANUMERIC + b"+/_=-")] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[list(b"0123456789")] = True


def pattern_spans(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """First and end byte, kind number and first byte of the secret value of each pattern's matches.

    Matches of one kind do not overlap; those with too short a value are dropped.
    """
    for kind, pattern in PATTERNS.items():
        group = 2 if kind == "assign" else 0
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= LEAST[kind]:
                yield match.start(), match.end(), KINDS.index(kind), match.start(group)


def candidates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end bytes of the runs of at least ``CANDIDATE_BYTES`` value characters."""
    inside = _VALUE_BYTES[data]
    change = np.ones(len(data) + 1, bool)
    change[1 : len(data)] = inside[1:] != inside[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    long = (ends - starts >= CANDIDATE_BYTES) & inside[starts] if len(data) else np.zeros(0, bool)
    return starts[long], ends[long]


def cut_runs(starts: np.ndarray, ends: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end bytes of the parts that windows show of each run, and the number of each run's first part.

    Parts have ``VALUE`` bytes, or the whole of a shorter run, and overlap by
    half at least. With ``most``, longer runs have only that many, evenly spread.
    """
    room = np.maximum(ends - starts - VALUE, 0)
    counts = 1 - (-room // (VALUE // 2))
    if most:
        counts = np.minimum(counts, most)
    first = np.cumsum(counts) - counts
    step = np.arange(counts.sum()) - np.repeat(first, counts)
    begin = np.repeat(starts, counts) + step * np.repeat(room, counts) // np.repeat(np.maximum(counts - 1, 1), counts)
    return begin, np.minimum(begin + VALUE, np.repeat(ends, counts)), first


def windows(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the network sees of each part of a run: bytes before, the part's bytes, bytes after.

    Places outside the text, or past a short value, are 0.
    """
    owner = np.searchsorted(offsets, starts, side="right") - 1
    first, last = offsets[owner][:, None], offsets[owner + 1][:, None]
    lead = starts[:, None] + np.arange(-BEFORE, 0)
    value = starts[:, None] + np.arange(VALUE)
    tail = ends[:, None] + np.arange(AFTER)
    at = np.concatenate([lead, value, tail], 1)
    seen = np.concatenate([lead >= first, value < ends[:, None], tail < last], 1)
    return np.where(seen, data[np.clip(at, 0, max(len(data) - 1, 0))], 0).astype(np.uint8)


@dataclass
class CharNetwork:
    """Characters are embedded, convolved and pooled to their strongest answer, then weighed."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    threshold: float = 0.5
    slope: float = 1.0
    shift: float = 0.0
    WIDTH = 5

    @classmethod
    def new(cls, seed: int = 7, size: int = 8, filters: int = 24) -> CharNetwork:
        draw = np.random.RandomState(seed)
        shape = (cls.WIDTH * size, filters)
        return cls(draw.randn(256, size) * 0.5, draw.randn(*shape) / np.sqrt(shape[0]), np.zeros(filters), np.zeros(filters + 1))

    def _forward(self, seen: np.ndarray):
        embedded = self.embedding[seen]
        rows = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH, axis=1).transpose(0, 1, 3, 2)
        rows = rows.reshape(len(seen), -1, self.filters.shape[0])
        answers = rows @ self.filters
        best = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0] + self.bias, 0)
        return rows, best, pooled, pooled @ self.weights[:-1] + self.weights[-1]

    def probability(self, seen: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        return _sigmoid(self.slope * self._logits(seen) + self.shift)

    def _logits(self, seen: np.ndarray) -> np.ndarray:
        """The answers of ``_forward``, summed from each character's share in the filters at each step."""
        size, places = self.embedding.shape[1], seen.shape[1] - self.WIDTH + 1
        shares = [(self.embedding @ self.filters[k * size : (k + 1) * size]).astype(np.float32) for k in range(self.WIDTH)]
        logits = np.zeros(len(seen))
        for k in range(0, len(seen), 256):
            part = seen[k : k + 256]
            answers = shares[0][part[:, :places]]
            for step in range(1, self.WIDTH):
                answers += shares[step][part[:, step : step + places]]
            logits[k : k + 256] = np.maximum(answers.max(1) + self.bias, 0) @ self.weights[:-1] + self.weights[-1]
        return logits

    def judge(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret: the highest of its windows."""
        if not len(starts):
            return np.zeros(0)
        starts, ends, first = cut_runs(starts, ends)
        cuts = [slice(k, k + SLICE_WINDOWS) for k in range(0, len(starts), SLICE_WINDOWS)]
        return np.maximum.reduceat(np.concatenate([self.probability(windows(data, offsets, starts[c], ends[c])) for c in cuts]), first)

    def strongest(self, runs: list[np.ndarray]) -> np.ndarray:
        """Of each run's windows, the one most likely to hold a secret."""
        counts = np.array([len(run) for run in runs])
        seen = np.concatenate(runs)
        order = np.lexsort([self._logits(seen), np.repeat(np.arange(len(runs)), counts)])
        return seen[order[np.cumsum(counts) - 1]]

    def fit(self, runs: list[np.ndarray], labels: np.ndarray, passes: int = 6, rate: float = 0.01, batch: int = 128) -> None:
        """Gradient descent on each run's strongest window, with per-weight step sizes; both labels count alike in total."""
        draw = np.random.RandomState(11)
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        params = [self.embedding, self.filters, self.bias, self.weights]
        self.weights[:-1] = draw.randn(len(self.weights) - 1) * 0.1
        squares = [np.zeros_like(p) for p in params]
        for _ in range(passes):
            seen = self.strongest(runs)
            order = draw.permutation(len(seen))
            for k in range(0, len(order), batch):
                chosen = order[k : k + batch]
                rows, best, pooled, logits = self._forward(seen[chosen])
                error = (_sigmoid(logits) - labels[chosen]) * balance[chosen] / len(chosen)
                down = error[:, None] * self.weights[:-1] * (pooled > 0)
                picked = rows[np.arange(len(chosen))[:, None], best]
                to_filters = np.einsum("nf,nfr->rf", down, picked)
                to_rows = down[:, :, None] * self.filters.T
                to_embedding = np.zeros_like(self.embedding)
                for step in range(self.WIDTH):
                    size = self.embedding.shape[1]
                    characters = np.take_along_axis(seen[chosen], best + step, 1)
                    np.add.at(to_embedding, characters, to_rows[:, :, step * size : (step + 1) * size])
                steps = [to_embedding, to_filters, down.sum(0), np.append(pooled.T @ error, error.sum())]
                for p, s, g in zip(params, squares, steps, strict=True):
                    s *= 0.99
                    s += 0.01 * g * g
                    p -= rate * g / (np.sqrt(s) + 1e-6)

    def calibrate(self, runs: list[np.ndarray], labels: np.ndarray, recall: float = RECALL, false_share: float = FALSE_SHARE) -> None:
        """Fit slope and shift of the logits on held-out examples and set the threshold.

        It is as low as it can be with at most ``false_share`` of the ordinary runs
        above it, but never so high that less than ``recall`` of the secrets are found.
        """
        seen = self.strongest(runs)
        logits = self._logits(seen)
        for _ in range(300):
            error = _sigmoid(self.slope * logits + self.shift) - labels
            self.slope -= 0.05 * float((error * logits).mean())
            self.shift -= 0.05 * float(error.mean())
        secrets, ordinary = (np.sort(self.probability(seen[labels == label])) for label in (1, 0))
        self.threshold = float(secrets[int((1 - recall) * len(secrets))])
        if len(ordinary):
            most = ordinary[len(ordinary) - 1 - int(false_share * len(ordinary))]
            self.threshold = min(self.threshold, float(np.nextafter(most, 2)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _overlaps(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which ranges share a byte with one of ``spans``."""
    if not spans or not len(starts):
        return np.zeros(len(starts), bool)
    low, high = np.array(sorted(spans)).T
    high = np.maximum.accumulate(high)
    before = np.searchsorted(low, ends) - 1
    return (before >= 0) & (high[np.maximum(before, 0)] > starts)


def window_hashes(seen: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(seen), np.uint64)
    for column in np.ascontiguousarray(seen).view("<u8").T:
        hashes = mix(hashes + column + np.uint64(1))
    return (hashes >> np.uint64(1)).astype(np.int64)


def labelled_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Label, kind, first and end bytes of the values that patterns find (1, by
    pattern) and of all other candidates (0, by whether they have a digit)."""
    spans = [
        (k, a + s, a + v, a + e)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        for s, e, k, v in pattern_spans(data[a:b].tobytes())
    ]
    starts, ends = candidates(data, offsets)
    plain = ~_overlaps(starts, ends, [(s, e) for _, s, _, e in spans])
    starts, ends = starts[plain], ends[plain]
    digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
    mixed = digits[ends] > digits[starts]
    kinds, _, values, stops = np.array(spans, np.int64).reshape(-1, 4).T
    groups = [(1, k, values[kinds == k], stops[kinds == k]) for k in range(len(PATTERNS))]
    groups += [(0, k, starts[mixed == k], ends[mixed == k]) for k in (0, 1)]
    for label, kind, first, last in groups:
        for k in range(0, len(first), SLICE_WINDOWS):
            yield label, kind, first[k : k + SLICE_WINDOWS], last[k : k + SLICE_WINDOWS]


def keep_smallest(kept: dict[int, bytes], data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[int, bytes]:
    """The windows of the ``SAMPLE_RUNS`` runs with the smallest hashes of their first windows, from ``kept`` and the new runs."""
    hashes = window_hashes(windows(data, offsets, starts, np.minimum(ends, starts + VALUE)))
    distinct = np.union1d(hashes, np.fromiter(kept, np.int64, len(kept)))[:SAMPLE_RUNS]
    new = np.flatnonzero(hashes <= distinct[-1])
    if not len(new):
        return kept
    begin, end, first = cut_runs(starts[new], ends[new], LEARN_WINDOWS)
    seen = windows(data, offsets, begin, end)
    for key, a, b in zip(hashes[new].tolist(), first, [*first[1:], len(seen)], strict=True):
        made = seen[a:b].tobytes()
        kept[key] = min(kept.get(key, made), made)
    return {key: kept[key] for key in distinct.tolist()}


def training_windows(docs: DataFrame, text_col: str) -> DataFrame:
    """Labelled runs from all documents, each with its windows end to end.

    Each task keeps only those of each label and kind that can be among the
    ``SAMPLE_RUNS`` with the smallest hashes of all, so the result stays small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[int, int], dict[int, bytes]] = {}
        for batch in batches:
            for _, data, offsets in text_chunks(batch, 0):
                for label, kind, starts, ends in labelled_runs(data, offsets):
                    kept[label, kind] = keep_smallest(kept.get((label, kind), {}), data, offsets, starts, ends)
        for (label, kind), found in kept.items():
            columns = [pa.array([x] * len(found), pa.int32()) for x in (label, kind)]
            columns += [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "kind", "hash", "seen"])

    found = docs.select(text_column(docs, text_col)).mapInArrow(run, "label int, kind int, hash long, seen binary")
    return found.groupBy("label", "kind", "hash").agg(F.min("seen").alias("seen"))


def draw_windows(found: DataFrame) -> list[Row]:
    """The ``SAMPLE_RUNS`` rows of each label and kind with the smallest hashes.

    Rows are first counted by the size of their hash, so that few more than these are fetched.
    """
    size = F.floor(8 * F.log2(F.col("hash") + F.lit(1.0))).cast("int")
    counts = found.groupBy("label", "kind", size.alias("size")).count().collect()
    wanted = F.lit(False)
    for (label, kind), group in groupby(sorted(counts), key=lambda row: row[:2]):
        total = 0
        for *_, last, count in group:
            total += count
            if total >= SAMPLE_RUNS:
                break
        wanted |= (F.col("label") == label) & (F.col("kind") == kind) & (size <= last)
    rows = sorted(found.where(wanted).collect())
    return [row for _, group in groupby(rows, key=lambda row: row[:2]) for row in islice(group, SAMPLE_RUNS)]


# What may stand before a secret where the fixed patterns see nothing.
LEADS = ("", "", "pwd: ", "pass=", "key = ", "login ", "auth: ", "bearer ", 'credentials": "')
_LETTERS = string.ascii_letters
FORMS: dict[str, Callable[[random.Random, str], str]] = {
    "mixed": lambda draw, word: "".join(draw.choices(_LETTERS + string.digits, k=draw.randrange(16, 60))),
    "base64": lambda draw, word: "".join(draw.choices(_LETTERS + string.digits + "+/", k=draw.randrange(22, 60))) + "=" * draw.randrange(3),
    "hexadecimal": lambda draw, word: "".join(draw.choices("0123456789" + draw.choice(["abcdef", "ABCDEF"]), k=draw.randrange(20, 60))),
    "password": lambda draw, word: word[: draw.randrange(3, 8)].rjust(3, "x")
    + str(draw.randrange(1, 1000))
    + "".join(draw.choices(_LETTERS + string.digits, k=draw.randrange(4, 8))),
}


def make_up_secrets(ordinary: list[bytes], each: int) -> dict[str, list[bytes]]:
    """Windows with ``each`` made-up secrets of every form, in place of ordinary runs of the corpus."""
    draw, made = random.Random(17), {}
    for name, form in FORMS.items():
        made[name] = []
        for place in draw.choices(ordinary, k=each):
            word = "".join(c for c in place[BEFORE : BEFORE + VALUE].decode("ascii", "ignore") if c.isalpha())
            lead = (place[:BEFORE] + draw.choice(LEADS).encode())[-BEFORE:]
            text = np.frombuffer(lead + form(draw, word).encode() + place[-AFTER:], np.uint8)
            begin, end, _ = cut_runs(np.array([BEFORE]), np.array([len(text) - AFTER]))
            made[name].append(windows(text, np.array([0, len(text)]), begin, end).tobytes())
    return made


def examples(found: list[tuple[int, bytes]]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Windows and label of each run, and the number of its value among those of the label.

    Each secret is also shown behind what stands before some ordinary runs, so
    that the network does not rely on a name.
    """
    value = lambda seen: seen[BEFORE : BEFORE + VALUE]
    made = [(label, seen, value(seen)) for label, seen in sorted(set(found), key=lambda run: (zlib.crc32(run[1]), run))]
    ordinary = [seen for label, seen, _ in made if not label]
    # Headings are rare in a sample, but their words are no secrets.
    made += [(0, seen.upper(), value(seen.upper())) for seen in ordinary[::CAPITALS]]
    before = cycle([seen[:BEFORE] for seen in ordinary])
    secrets = [(seen, own) for label, seen, own in made if label]
    made += [(1, lead + seen[BEFORE:], own) for seen, own in secrets for lead in islice(before, OTHER_PLACES)]
    made += [(1, seen, value(seen)) for form in make_up_secrets(ordinary, MADE_UP).values() for seen in form]
    numbers: dict[tuple[int, bytes], int] = {}
    for wanted in (0, 1):
        distinct = {own for label, _, own in made if label == wanted}
        numbers |= {(wanted, x): n for n, x in enumerate(sorted(distinct, key=lambda x: (zlib.crc32(x), x)))}
    runs = [np.frombuffer(seen, np.uint8).reshape(-1, BEFORE + VALUE + AFTER) for _, seen, _ in made]
    return runs, np.array([x[0] for x in made], np.int64), np.array([numbers[label, own] for label, _, own in made], np.int64)


def learn(found: list[tuple[int, bytes]], recall: float = RECALL, false_share: float = FALSE_SHARE) -> CharNetwork | None:
    """A network from labelled runs (see ``train``)."""
    if all(label for label, _ in found):
        return None
    runs, labels, numbers = examples(found)
    held = numbers % 4 == 0
    network = CharNetwork.new()
    network.fit([runs[k] for k in np.flatnonzero(~held)], labels[~held])
    network.calibrate([runs[k] for k in np.flatnonzero(held)], labels[held], recall, false_share)
    return network


def train(docs: DataFrame, text_col: str = "text", recall: float = RECALL, false_share: float = FALSE_SHARE) -> CharNetwork | None:
    """Learn from the patterns' findings in all documents, at most ``SAMPLE_RUNS`` per label and kind, and made-up secrets.

    Every fourth value is held out, in all its places, to set the threshold.
    None if the documents hold no run that the patterns leave open: then there is nothing to judge.
    """
    found = materialize(training_windows(docs, text_col))
    return learn([(row.label, bytes(row.seen)) for row in draw_windows(found)], recall, false_share)


SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
)


def add_secrets(docs: DataFrame, network: CharNetwork | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind, first and end character of each finding, and ``clean_text``.

    Findings are sorted by first character, then by the order of ``KINDS``.
    Those of the network overlap none of the patterns'. ``clean_text`` has
    ``[SECRET]`` in place of each secret value. NULL and empty texts have no
    findings and an empty clean text. Existing columns with these names are
    replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        spans = [list(pattern_spans(text)) for text in texts]
        if sent.value is not None:
            starts, ends = candidates(data, offsets)
            known = [(int(a) + s, int(a) + e) for a, found in zip(offsets, spans, strict=False) for s, e, _, _ in found]
            plain = ~_overlaps(starts, ends, known)
            starts, ends = starts[plain], ends[plain]
            sure = sent.value.judge(data, offsets, starts, ends) >= sent.value.threshold
            for start, end in zip(starts[sure].tolist(), ends[sure].tolist(), strict=True):
                text = int(np.searchsorted(offsets, start, side="right")) - 1
                start, end = start - int(offsets[text]), end - int(offsets[text])
                spans[text].append((start, end, KINDS.index("model"), start))
        found, clean = [], []
        for text, own in zip(texts, spans, strict=True):
            own.sort(key=lambda span: (span[0], span[2]))
            places = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]) if own else None
            found.append([{"kind": KINDS[k], "start": int(places[s]), "end": int(places[e])} for s, e, k, _ in own])
            clean.append(_without(text, sorted((v, e) for _, e, _, v in own)))
        arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(found, arrow), pa.array(clean, pa.string())]

    fields = [T.StructField("secrets", T.ArrayType(SPAN)), T.StructField("clean_text", T.StringType())]
    return map_texts(docs, compute, fields, text_col, keep)


def _without(text: bytes, values: list[tuple[int, int]]) -> str:
    """``text`` with each of the sorted byte ranges replaced, overlapping ones by one mark."""
    parts, at = [], 0
    for start, end in values:
        if start >= at:
            parts += [text[at:start], b"[SECRET]"]
        at = max(at, end)
    return b"".join([*parts, text[at:]]).decode()


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents with secret values replaced in their texts; other columns stay. NULL texts stay NULL."""
    scanned = add_secrets(docs.withColumn("__row", F.struct("*")), train(docs, text_col), text_col, keep=["__row"])
    text = F.when(F.col("__row")[text_col].isNotNull(), F.col("clean_text")).alias(text_col)
    return scanned.select(*[text if c == text_col else F.col("__row")[c].alias(c) for c in docs.columns])


def secret_findings(spark, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts per pattern and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scanned = add_secrets(docs, train(docs), keep=["doc_id"]).drop("clean_text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("secrets", lambda s: s["kind"] != "model")
    return scanned.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
