"""The filter audit, compared with SQL that applies every order to every document."""

from __future__ import annotations

import random

import duckdb
import pytest

from starflow.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, repeated_texts


def made_up_documents() -> list[tuple]:
    """Made-up texts that fail every combination of filters, with many copies of one."""
    draw = random.Random(2)
    texts = [None, "", " \n", "short", "é" * 90 + "AB", "SHORT & loud"]
    for words in (3, 250):
        for pool in (2, 10_000):
            texts += [" ".join(f"{sign}w{draw.randrange(pool)}" for _ in range(words)) for sign in ("", "Q", "#", "Q|") for _ in range(3)]
    rows = [(key, draw.choice(texts), draw.choice(["web", "books", None])) for key in range(300)]
    rows += [(key, "copy", "web") for key in range(300, 420)]
    return [*rows, *rows[:5], (7, "another text of a known id", "web"), (None, "copy", "web"), (None, None, None)]


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*row, 1) for row in made_up_documents()], "doc_id long, text string, source string, id int").repartition(4)
    labels = [(key, key % 2, int(key % 3 == 0)) for key in range(0, 420, 3)] + [(6, 1, 0), (None, 1, 1), (9, None, None), (999, 1, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_audit_matches_sql(tables):
    connection = duckdb.connect()
    for name, table in zip(("documents", "labels"), tables, strict=True):
        connection.register(name, table.toArrow())
    result = audit_filters(*tables)
    expected = connection.execute(FILTER_AUDIT_SQL)
    assert result.columns == [column[0] for column in expected.description]
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
    assert result.count() == 3 * 120 * 5


def test_copies_of_frequent_texts_are_shared_by_tasks(tables):
    docs = tables[0].selectExpr("doc_id AS id", "coalesce(text, '') AS text", "length(text) % 2 AS hash").fillna(0, "hash")
    first = {}
    rows = [(row.id, row.text) for row in docs.collect() if row.id is not None]
    for key, text in rows:
        first[text] = min(key, first.get(text, key))
    expected = sorted((key, text) for key, text in rows if first[text] < key)
    for task_copies in (10_000, 7):
        # Different texts share a hash here, as they do by chance in a large corpus.
        assert sorted((row.id, row.text) for row in repeated_texts(docs, task_copies).collect()) == expected


def test_no_documents(tables):
    assert audit_filters(tables[0].limit(0), tables[1]).count() == 0
