"""Small documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone Garden of the and über façade winter 42 lamp Ocean quiet paper 漢字 maple cloud don't I'll e-mail".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(300)) * (draw.random() < 0.5) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: ordinary ones, copies, near copies, shared passages, empty, NULL, blank and very long ones."""
    base, passage = prose(1, 120), prose(2, 30)
    near = base.split(" ")
    near[60] = "changed"
    texts = [base, base, " ".join(near), f"{passage} {prose(3, 50)}", f"{prose(4, 40)}\n{passage}\t{prose(5, 40)}", None, "", " \n ", "word", "two words"]
    texts += ["x" * 3000, prose(6, 30_000), base.upper(), passage, "a\r\n\r\nb", *[prose(k, 20) for k in range(10, 30)]]
    return [*enumerate(texts, 1), (None, prose(7, 20)), (None, None)]


@pytest.fixture(scope="session")
def texts():
    return odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    rows = [(key, text, "made up", -1) for key, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
