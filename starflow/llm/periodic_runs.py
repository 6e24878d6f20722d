"""Texts that repeat themselves: runs of words with a period.

Equal stretches of 1, 2, 4, 8 ... words of a text get equal numbers, a
dictionary of its basic factors. A run whose period lies between one such length
and twice that length begins with two equal factors one period apart. So for
each length only the next occurrences within twice that length can propose a
period. In a text that keeps repeating they form arithmetic progressions, whose
inner members are all preceded by the same word and begin no run: these are
jumped over. What is left is extended with the dictionary, from the longest
factors to the shortest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.text_arrays import WHITE_SPACE, WordRule, covered, distinct_ranges, hash_words, join_words, map_texts, ragged, spread

LEAST_WORDS = 12
RULE = WordRule.between(WHITE_SPACE, lower=False)


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, 8 ... words from each place on: the number of that stretch, -1 if it occurs only there."""
    size, levels = len(words), []
    places, keys = np.arange(size), words
    while len(places):
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts[which] > 1
        if not again.any():
            break
        numbers = np.full(size, -1, np.int32)
        numbers[places[again]] = which[again]
        length = 1 << len(levels)
        levels.append(numbers)
        places = np.flatnonzero(numbers[: max(size - length, 0)] >= 0)
        places = places[numbers[places + length] >= 0]
        keys = numbers[places].astype(np.int64) * size + numbers[places + length]
    return levels


def proposals(numbers: np.ndarray, length: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of ``length`` to twice that, where equal factors follow different words."""
    places = np.flatnonzero(numbers >= 0)
    places = places[np.argsort(numbers[places], kind="stable")]
    keys = numbers[places] * np.int64(4 * len(numbers)) + places
    before = np.where(places > 0, words[places - 1], -1)
    # Neighbours in the list that follow the same word are one group.
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = (before[1:] != before[:-1]) | (numbers[places[1:]] != numbers[places[:-1]])
    edges = np.flatnonzero(new)
    group_end = np.repeat(edges[1:], np.diff(edges))
    own = np.arange(len(places))
    at, last = np.searchsorted(keys, keys + length), np.searchsorted(keys, keys + 2 * length)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        near = at < last[own]
        own, at = own[near], at[near]
        if not len(own):
            return np.concatenate(starts), np.concatenate(periods)
        differs = before[at] != before[own]
        stop = np.minimum(group_end[at], last[own])
        counts = np.where(differs, stop - at, 0)
        first = np.repeat(places[own], counts)
        starts.append(first)
        periods.append(places[spread(at, counts)] - first)
        at = stop


def equal_words(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many words from the places ``first`` and ``second`` on are equal."""
    common = np.zeros(len(first), np.int64)
    for level in reversed(range(len(levels))):
        inside = np.flatnonzero(second + common < len(levels[level]))
        a, b = (levels[level][x[inside] + common[inside]] for x in (first, second))
        common[inside[(a == b) & (a >= 0)]] += 1 << level
    return common


def find_runs(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of all runs, by first word, then period.

    ``words`` numbers the words of some texts end to end, ``texts`` tells each one's text.
    """
    # With the text in its number no word equals one of another text, so no run crosses a border.
    words = texts * (words.max(initial=0) + 1) + words
    levels = basic_factors(words)
    found = [proposals(numbers, 1 << level, words) for level, numbers in enumerate(levels)]
    starts, periods = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (words[:0], words[:0])
    lengths = equal_words(levels, starts, starts + periods) + periods
    run = lengths >= np.maximum(least, 2 * periods)
    starts, lengths, periods = starts[run], lengths[run], periods[run]
    # A run also has every multiple of its period.
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    smallest = np.ones(len(starts), bool)
    smallest[1:] = (starts[1:] != starts[:-1]) | (lengths[1:] != lengths[:-1])
    starts, lengths, periods = starts[smallest], lengths[smallest], periods[smallest]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def add_runs(docs: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to each document.

    Words stand between white space. A run is a stretch of at least
    ``least_words`` words that repeats its first ``period`` words at least once
    in full and cannot be made longer on either side. ``runs`` lists ``start``
    (numbered from 0), ``length`` and smallest ``period``, by start, then
    period. ``collapsed_text`` keeps of each run only its first period, the
    words left with one blank between them. NULL, empty and blank texts have no
    runs and an empty collapsed text. Each row is judged on its own, so repeated
    rows do no harm. Existing columns with these names are replaced.
    """

    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(data, offsets, RULE)
        texts = words.texts
        starts, lengths, periods = find_runs(distinct_ranges(data, words.starts, words.ends)[1], texts, least_words)
        again = covered(starts + periods, lengths - periods, len(texts))
        fields = [starts - words.bounds[texts[starts]], lengths, periods]
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], RUN.names)
        return [
            ragged(runs, np.bincount(texts[starts], minlength=len(offsets) - 1)),
            pa.array(join_words(data, offsets, words, ~again, RULE), pa.string()),
        ]

    fields = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed_text", T.StringType())]
    return map_texts(docs, compute, fields, text_col, keep)


def summarise_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, its longest run and digests of all runs and of the collapsed text.

    ``exponent_milli`` says how often the longest run's period fits into it, in
    thousandths. Among equally long runs the first one counts, then the one with
    the shorter period. ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    found = add_runs(docs, text_col, keep=[id_col])
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.minus")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-F.col("longest.minus") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
