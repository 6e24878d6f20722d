"""Repeated passages and near-duplicates, compared with brute force."""

from __future__ import annotations

import re

import pytest

from starflow.llm import jaccard_join
from starflow.llm.jaccard_join import keep_one_of_each, near_duplicates
from starflow.llm.substring_dedup import remove_repeats
from starflow.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts, length=13):
    seen, left = {}, {}
    for key, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[k : k + length]), key) < key:
                gone.update(range(k, k + length))
        left[key] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return left


def test_repeats_match_brute_force(docs, no_docs, texts):
    rows = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect() if r.doc_id is not None}
    expected = without_repeats(texts)
    assert rows == expected
    assert sum(x[1] for x in expected.values()) > 200
    assert remove_repeats(no_docs).count() == 0


def components(texts, length, share):
    sets = {}
    for key, text in texts:
        if key is not None:
            words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
            length_here = min(length, len(words))
            sets[key] = {tuple(words[k : k + length_here]) for k in range(len(words) - length_here + 1)} if words else set()
    group, links = {key: key for key in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common * share[1] >= share[0] * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key], links[key]) for key in sets}


@pytest.mark.parametrize(("length", "share"), [(3, (9, 10)), (5, (4, 5))])
def test_near_duplicates_match_brute_force(docs, texts, length, share):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(docs, shingle_words=length, share=share).collect()}
    found.pop(None)
    assert found == components(texts, length, share)


def test_chain_of_links_is_one_group(spark):
    """Made-up chain: each text is similar to the next, the ends are not similar to each other."""
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(f"new{j}" if j < 6 * k else w for j, w in enumerate(words))) for k in range(12)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert components(rows, 3, (9, 10)) == {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found}


def test_links_of_a_large_group_are_counted_in_blocks(spark, monkeypatch):
    """Made-up near copies: each has a few words of its own, some are equal, and not all are linked with each other."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    words = [f"w{k}" for k in range(150)]
    rows = [(k, " ".join(f"x{k % 50}" if j in (k % 50, 3 * (k % 5)) else w for j, w in enumerate(words))) for k in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), share=(93, 100)).collect()
    expected = components(rows, 3, (93, 100))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected
    assert len({links for _, _, links in expected.values()}) > 2


def test_different_texts_with_one_id_are_apart(spark):
    """Made-up rows: the first two share an id, each has a copy under another one."""
    texts = [" ".join(f"{letter}{k}" for k in range(20)) for letter in "ab"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (None, texts[0])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.n_links) for r in found) == [(0, None, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_long_chains_need_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(jaccard_join, "materialize", lambda rows: written.append(1) or materialize(rows))
    links = spark.range(1000).selectExpr("id a", "id + 1 b").unionAll(spark.range(2000, 2003).selectExpr("id a", "5000 b"))
    groups = {row.node: row.component for row in jaccard_join.connect(links).collect()}
    assert groups == {**dict.fromkeys(range(1001), 0), **dict.fromkeys((2000, 2001, 2002, 5000), 2000)}
    assert len(written) <= 20


def test_one_document_of_each_group_stays(docs, no_docs, texts):
    kept = keep_one_of_each(docs)
    expected = {k for k, (_, group, _) in components(texts, 3, (9, 10)).items() if group == k} | {None}
    assert {r.doc_id for r in kept.collect()} == expected
    assert kept.columns == docs.columns
    assert keep_one_of_each(no_docs).count() == 0


def test_similar_looking_long_words_are_different(spark):
    """Made-up words that hashes summed over powers of one number, modulo 2^64, cannot tell apart."""
    order = [bin(k).count("1") % 2 for k in range(512)]
    words = ["".join(letters[k] for k in order) for letters in ("ab", "ba")]
    start = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(k, f"{start} {word}") for k, word in enumerate(words)], "doc_id long, text string")
    assert [row.n_removed for row in remove_repeats(docs).collect()] == [0, 0]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates(docs).collect()} == {0: 0, 1: 1}
