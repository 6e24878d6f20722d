"""Periodic runs, compared with a search through all places and periods."""

from __future__ import annotations

import random
import re

from starflow.llm.periodic_runs import add_runs, summarise_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Made-up word salads, some of which begin to loop."""
    draw = random.Random(5)
    texts: list[tuple[int | None, str | None]] = [(-1, None), (-2, ""), (-3, " \n\t "), (None, "a b " * 9), (7, "copy " * 20), (7, "copy " * 20)]
    texts += [(-4, "x " * 30_000), (-5, "one\n" + "é ß  ç\t" * 12 + "two")]
    # Equal stretches that end at the border of two texts must not join.
    texts += [(-6, "p q r s t u p q r s t"), (-7, "u p q r s t u p q r s t u")]
    for key in range(10, 300):
        words = draw.choices("abcd"[: draw.randrange(1, 5)], k=draw.randrange(1, 70))
        if key % 2:
            start = draw.randrange(len(words))
            period = 1 + draw.randrange(1 + (len(words) - start) // 2)
            words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
        texts.append((key, " ".join(words)))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(*row, "own") for row in texts], "doc_id long, text string, runs string").repartition(3)
    for least in (12, 2):
        found = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed_text) for r in add_runs(docs, least_words=least).collect()), key=repr)
        expected = []
        for key, text in texts:
            words = WORD.findall(text or "")
            runs = [(0, 30_000, 1)] if key == -4 else all_runs(words, least)
            expected.append((key, runs, collapsed(words, runs)))
        assert found == sorted(expected, key=repr)
    assert add_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 6 + "- " + "c d e " * 5 + "- " + "f g h i j " * 3
    rows = summarise_runs(spark.createDataFrame([(1, text), (2, "no run here")], "doc_id long, text string")).collect()
    summary = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows}
    assert summary == {1: (3, 13, 15, 3, 5000), 2: (0, None, None, None, None)}
