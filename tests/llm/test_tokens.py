"""Token counts and the BPE codec give what the tokenizers library gives."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from starflow.llm.bpe_codec import Codec, decode_tokens, encode_texts
from starflow.llm.pretokens import Vocabulary, vocabulary_path
from starflow.llm.text_arrays import text_bytes
from starflow.llm.token_counts import Counter, add_token_counts, tokens_by_source


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(vocabulary_path())


def test_random_strings_match_the_library(vocabulary):
    pieces = ["a", "aa", "th", "the", "ing", "É", "1", "²", "'", "'s", "'ll", " ", "  ", "\n", "!", "==", "<|endoftext|>", "漢", "😀", "\u1c89", "\x85"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(15))) for _ in range(4000)] + ["a" * 3001, "ab" * 1500]
    data, offsets = text_bytes(pa.array(texts))
    codec = Codec(vocabulary)
    ids, counts = codec.encode(data, offsets)
    expected = [x.ids for x in vocabulary.library.encode_batch(texts, add_special_tokens=False)]
    each = np.split(ids, np.cumsum(counts)[:-1])
    assert [x.tolist() for x in each] == expected
    assert Counter(vocabulary).count(data, offsets).tolist() == [len(x) for x in expected]
    assert [codec.decode(x) for x in each] == texts


def test_documents_round_trip(docs, texts, vocabulary):
    encoded = encode_texts(docs, vocabulary)
    found = {r.doc_id: r.text for r in decode_tokens(encoded.drop("text"), vocabulary).collect() if r.doc_id is not None}
    assert found == {key: text or "" for key, text in texts if key is not None}


def test_counts_of_odd_documents(docs, no_docs, texts, vocabulary):
    rows = {r.doc_id: r for r in add_token_counts(docs, vocabulary, limit=100).collect() if r.doc_id is not None}
    for key, text in texts:
        if key is not None:
            tokens = len(vocabulary.library.encode(text or "", add_special_tokens=False).ids)
            assert (rows[key].n_bytes, rows[key].n_tokens, rows[key].over_limit) == (len((text or "").encode()), tokens, tokens > 100)
    assert add_token_counts(no_docs, vocabulary).count() == 0
    assert tokens_by_source(docs, vocabulary, "score").first().docs == len(texts)


def test_long_words_match_the_library(vocabulary):
    """Made-up words without a blank, and two of equal letters in another order."""
    draw = random.Random(4)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    order = [bin(k).count("1") % 2 for k in range(512)]
    texts = ["".join(letters[k] for k in order) for letters in ("ab", "ba")]
    texts += ["".join(draw.choices(letters, k=size)) for letters in ("ACGT", alphabet, "a") for size in (199, 201, 999, 1001, 300_000)]
    data, offsets = text_bytes(pa.array(texts))
    started = time.process_time()
    ids, counts = Codec(vocabulary).encode(data, offsets)
    assert time.process_time() - started < 60
    expected = [x.ids for x in vocabulary.library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert Counter(vocabulary).count(data, offsets).tolist() == [len(x) for x in expected]
