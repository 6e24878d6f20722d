"""The vocabulary of a byte-level BPE tokenizer and its rule for cutting text into pre-tokens.

A pre-token is a run of letters, of numbers or of other signs, with at most one
blank before it, an English contraction, or white space; merges never cross its
borders. The cuts are found on arrays of character classes, a chunk of texts at
a time. The vocabulary comes from a tokenizer's JSON file, read on the driver.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from dataclasses import dataclass, field

import numpy as np
from tokenizers import Tokenizer

from starflow.llm.text_arrays import distinct_ranges

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = 1, 2, 3, 4, 255
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_RANK = np.int32(2**31 - 1)
VOCABULARY_FILE = "byte_bpe_50k.json"


@dataclass
class Vocabulary:
    """Tokens by id, merges by rank, and the special strings that texts may hold."""

    source: str
    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray = field(repr=False)  # token of each single byte
    pair_keys: np.ndarray = field(repr=False)  # left * 2^32 + right, ascending
    pair_ranks: np.ndarray = field(repr=False)
    merged: np.ndarray = field(repr=False)  # token that each rank makes
    parts: np.ndarray = field(repr=False)  # left and right part of each token, -1 for single bytes
    made_at: np.ndarray = field(repr=False)  # rank that makes each token, -1 for single bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer's JSON file. Only byte-level BPE without normalisation is known."""
        with open(path, encoding="utf-8") as file:
            source = file.read()
        spec = json.loads(source)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        to_byte = {letter: byte for byte, letter in enumerate(letters)}
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, token in ids.items():
            tokens[token] = bytes(to_byte[c] for c in text) if text not in special else text.encode()
        for text, token in special.items():
            tokens[token] = text.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, merged = (np.array([ids[f(m)] for m in merges], np.int64) for f in (lambda m: m[0], lambda m: m[1], "".join))
        parts, made_at = np.full((len(tokens), 2), -1), np.full(len(tokens), -1)
        parts[merged], made_at[merged] = np.stack([left, right], 1), np.arange(len(merges))
        if (np.maximum(made_at[left], made_at[right]) >= np.arange(len(merges))).any() or len(set(merged.tolist())) < len(merges):
            raise ValueError(f"{path}: a merge stands before those that make its parts")
        keys = left << 32 | right
        order = np.argsort(keys)
        byte_ids = np.array([ids[letter] for letter in letters], np.int32)
        return cls(source, tokens, special, byte_ids, keys[order], order.astype(np.int32), merged.astype(np.int32), parts, made_at)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or ``NO_RANK``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    @functools.cached_property
    def classes(self) -> np.ndarray:
        """Class of every character; those newer than Python's tables are UNKNOWN until met."""
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.full(0x110000, OTHER, np.uint8)
        for code in range(0x110000):
            category = unicodedata.category(chr(code))
            table[code] = UNKNOWN if category == "Cn" else kinds.get(category[0], OTHER)
        table[WHITE_SPACE] = SPACE
        return table

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.source)

    def classify(self, characters: np.ndarray) -> np.ndarray:
        """Class of each character, asking the tokenizers library about unknown ones."""
        kinds = self.classes[characters]
        if (kinds == UNKNOWN).any():
            for code in np.unique(characters[kinds == UNKNOWN]).tolist():
                joins = lambda lead: len(self.library.pre_tokenizer.pre_tokenize_str(lead + chr(code))) == 1
                self.classes[code] = LETTER if joins("a") else NUMBER if joins("1") else OTHER
            kinds = self.classes[characters]
        return kinds


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: printable bytes for
    themselves, the others for the characters from 256 on, in order."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


@dataclass
class PreTokens:
    """Pre-tokens of some texts in reading order: first and end byte, text number.
    ``special`` is the id of a special string, -1 for ordinary ones."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    special: np.ndarray

    def distinct(self, data: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The different pre-tokens, the number of one of each, and which of them each pre-token is."""
        found, which = distinct_ranges(data, self.starts, self.ends)
        one = np.zeros(len(found), np.int64)
        one[which] = np.arange(len(which))
        return found.to_pylist(), one, which


def cut(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> PreTokens:
    """Cut texts into pre-tokens, special strings standing for themselves."""
    n = len(data)
    found = _special_strings(data, offsets, vocabulary)
    borders = np.unique(np.concatenate([offsets, *[np.array(x[:2], np.int64) for x in found]]))
    starts = _cut_pieces(data, borders, vocabulary) if n else np.zeros(0, np.int64)
    special = np.full(len(starts), -1, np.int32)
    if found:
        inside = np.zeros(len(starts), bool)
        for start, end, token in found:
            inside |= (starts > start) & (starts < end)
            special[starts == start] = token
        starts, special = starts[~inside], special[~inside]
    ends = np.append(starts[1:], n)[: len(starts)]
    return PreTokens(starts, ends, np.searchsorted(offsets, starts, side="right") - 1, special)


def _special_strings(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> list[tuple[int, int, int]]:
    """First byte, end byte and id of the special strings, leftmost first, not overlapping."""
    whole, hits = data.tobytes(), []
    for text, token in vocabulary.special.items():
        name, at = text.encode(), -1
        while (at := whole.find(name, at + 1)) >= 0:
            if offsets[np.searchsorted(offsets, at, side="right")] >= at + len(name):
                hits.append((at, at + len(name), token))
    found: list[tuple[int, int, int]] = []
    for hit in sorted(hits, key=lambda h: (h[0], -h[1])):
        if not found or hit[0] >= found[-1][1]:
            found.append(hit)
    return found


def _cut_pieces(data: np.ndarray, borders: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """First byte of each pre-token; no pre-token crosses one of ``borders``."""
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds = vocabulary.classify(characters)
    size = len(characters)
    opens = np.zeros(size + 1, bool)
    opens[np.searchsorted(first_bytes, borders)] = True
    opens[size] = True
    cuts = opens.copy()
    cuts[1:size] |= kinds[1:] != kinds[:-1]
    # The last white space before other text stands alone, or joins that text if it is a blank.
    before_text = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~opens[1:size])
    cuts[before_text] = True
    blanks = before_text[characters[before_text] == 0x20]
    cuts[blanks + 1] = False
    # A contraction begins at an apostrophe that no blank or other sign belongs to.
    marks = np.flatnonzero((characters[:-1] == 0x27) & cuts[: size - 1] & (kinds[1:] == LETTER) & ~opens[1:size])
    for ending in CONTRACTIONS:
        fits = marks[marks + len(ending) < size]
        for k, letter in enumerate(ending, 1):
            fits = fits[(characters[fits + k] == ord(letter)) & ~opens[fits + k]]
        cuts[fits + 1] = False
        cuts[fits + 1 + len(ending)] = True
    return first_bytes[cuts[:size]]
