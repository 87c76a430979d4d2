"""Exact byte-pair encoding in linear time, and decoding.

The automaton finds the longest token at each position of a word.  A token may follow another only
if the merges would leave that border alone; such pairs are looked up in a table that fills as they
are met.  Where a token can't follow, the next shorter one is tried, and positions without a way on
are closed, so each is visited a bounded number of times.  Normalisation and word splitting are
those of the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.rows import add_columns, in_slices, kept_in_worker

WORD_END = "\n"  # no token holds this character, as byte-level alphabets have only printable ones
MEMO_WORDS = 400_000
UNUSUAL = re.compile("[^\t\n\r -~\xa1-\xff]")  # beyond these, only the library normalises and splits


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memo(dict):
    """Results by key, in bounded memory: when full, only keys asked for again are carried over."""

    def __init__(self, make):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, key):
        if len(self) >= MEMO_WORDS:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value


class BytePairs:
    """Encoder and decoder of a byte-level BPE vocabulary whose words split at spaces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._library = Tokenizer.from_file(path)
        self._lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self._suffix = model["end_of_word_suffix"] or ""
        self._end = WORD_END if self._suffix else ""
        own = {self._own(text): number for text, number in model["vocab"].items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made: dict[str, tuple[str, str]] = {}
        for a, b in merges:
            made.setdefault(self._own(a + b), (self._own(a), self._own(b)))
        # tokens are numbered in the order in which merges make them, after the single characters
        texts = [t for t in own if t not in made] + list(made)
        number = {t: k for k, t in enumerate(texts)}
        self._first_made = len(texts) - len(made)
        self._halves = [(0, 0)] * self._first_made + [(number[a], number[b]) for a, b in made.values()]
        self._joined = {(number[a], number[b]): number[t] for t, (a, b) in made.items()}
        self._length = [len(t) for t in texts]
        self._ids = [own[t].to_bytes(4, "little") for t in texts]
        self._shorter = [next((number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in number), None) for t in texts]
        self._automaton = ahocorasick.Automaton()
        for t, k in number.items():
            self._automaton.add_word(t, k)
        self._automaton.make_automaton()
        self._fits = _Memo(lambda pair: self._compatible(*pair))
        self._words = _Memo(self._encode_word)
        self._usual = _Memo(lambda word: self._encode_word(self._letters_of(word) + self._end))
        self._chunks = _Memo(self._plain)
        # the byte-level alphabet: printable bytes stand for themselves, others follow from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self._alphabet = {b: 256 + k for k, b in enumerate(others)}
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        pattern = split["pattern"]["Regex"]
        for kind in (r"\p{L}", r"\p{N}"):  # written out for the usual characters, which is faster to match
            pattern = pattern.replace(kind, "".join(c for c in map(chr, range(256)) if regex.match(kind, c)))
        self._split = re.compile(pattern).findall

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self._borders = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        table = {**model["vocab"], **special}
        pieces = [b""] * (max(table.values()) + 1)
        for text, k in table.items():
            pieces[k] = text.encode() + b" "
        self._offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        self._letters = np.frombuffer(b"".join(pieces), np.uint8)

    def _own(self, text: str) -> str:
        return text[: -len(self._suffix)] + WORD_END if self._suffix and text.endswith(self._suffix) else text

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        Both tokens are taken apart again, the last merge first.  If the parts then at the border
        could merge earlier than what was just undone, merging would have crossed the border.
        Equal merges happen from left to right.
        """
        undone = len(self._ids) + 1
        while True:
            if self._joined.get((left, right), undone) < undone:
                return False
            if max(left, right) < self._first_made:
                return True
            if left > right:
                undone, left = left, self._halves[left][1]
            else:
                undone, right = right + 1, self._halves[right][0]

    def _encode_word(self, word: str) -> bytes:
        size = len(word)
        length, shorter, fits = self._length, self._shorter, self._fits
        longest: list[int | None] = [None] * size
        for end, token in self._automaton.iter(word):
            longest[end + 1 - length[token]] = token
        token = longest[0]
        if token is not None and length[token] == size:
            return self._ids[token]
        closed, chosen, at = set(), [], 0
        while at < size:
            if token is None:
                closed.add(at)
                token = chosen.pop()
                at -= length[token]
                token = shorter[token]
            elif at + length[token] not in closed and (not chosen or fits[chosen[-1], token]):
                chosen.append(token)
                at += length[token]
                token = longest[at] if at < size else None
            else:
                token = shorter[token]
        return b"".join([self._ids[t] for t in chosen])

    def _letters_of(self, word: str) -> str:
        return word if word.isascii() else word.encode().decode("latin-1").translate(self._alphabet)

    def _plain(self, chunk: str) -> bytes:
        text = self._library.normalizer.normalize_str(chunk)
        return b"".join([self._words[word + self._end] for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)])

    def _part(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))
        return b"".join(map(self._usual.__getitem__, self._split(text.lower() if self._lowers else text)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers; no word may hold a space."""
        parts = self._borders.split(text) if self._borders else [text]
        return b"".join([self._special.get(p) or self._part(p) for p in parts if p])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with single spaces between them, as UTF-8."""
        if len(ids) == 0:
            return b""
        start = self._offsets[ids]
        size = self._offsets[ids + 1] - start
        ends = np.cumsum(size)
        places = np.arange(ends[-1]) + np.repeat(start - ends + size, size)
        return self._letters[places[:-1]].tobytes()


def byte_pairs(path: str) -> BytePairs:
    """The encoder of a vocabulary file, which a Python worker keeps from one task to the next."""
    return kept_in_worker(BytePairs, path)


def encode_texts(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its tokens.

    ``path`` names a tokenizers file whose words have an end mark and no spaces.  Adds
    ``token_ids`` (little-endian unsigned 32-bit numbers, no special tokens added) and
    ``n_tokens``; both replace columns of the same name.  Special tokens written out in a text are
    recognised.  NULL and empty texts have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(path)
        for batch in in_slices(batches):
            ids = [encoder.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                                             ["row", "token_ids", "n_tokens"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col), F.lit(0).alias("__"))
    return add_columns(docs.select(row.alias("row"), F.col(text_col).alias("text")), run, "token_ids binary, n_tokens long").drop("__")


def decode_tokens(encoded: DataFrame, path: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes of its tokens' text; NULL ids give no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(path)
        for batch in in_slices(batches, 64):
            texts = [encoder.decode(np.frombuffer(x or b"", "<u4").astype(np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary())], ["row", "decoded"])

    row = F.struct(*(F.col(f"`{c}`") for c in encoded.columns))
    return add_columns(encoded.select(row.alias("row"), F.col(ids_col).alias("ids")), run, "decoded binary")
