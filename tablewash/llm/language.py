"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word can be cut
into pieces in many ways; its probability is the sum over all of them, which the forward algorithm
takes in one pass.  Training repeats the expected piece counts over the words of labelled texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.rows import in_slices, kept_in_worker, store

LETTERS = r"\p{L}+"
LONGEST_WORD = 32  # longer words are taken in parts of this length, so that no probability vanishes
START = "▁"
MEMO_WORDS = 400_000


class Pieces:
    """The pieces of a vocabulary, numbered from 1; 0 is any other single character.

    Pieces of several characters form a tree, kept as a table of steps by node and character, so
    that all spans of many words are looked up together.
    """

    def __init__(self, number: dict[str, int]):
        self.count = len(number) + 1
        self.longest = max(map(len, number), default=1)
        self._single = np.zeros(sys.maxunicode + 1, np.int32)
        self._letter = np.zeros(sys.maxunicode + 1, np.int32)
        longer = [p for p in number if len(p) > 1]
        letters = {c: k for k, c in enumerate(sorted(set("".join(longer))), 1)}
        for c, k in letters.items():
            self._letter[ord(c)] = k
        nodes = {start: k for k, start in enumerate(sorted({p[:n] for p in longer for n in range(len(p) + 1)}, key=len), 1)}
        self._step = np.zeros((len(nodes) + 1, len(letters) + 1), np.int32)  # node 0: no piece goes on like this
        self._piece = np.full(len(nodes) + 1, -1, np.int32)
        for start, k in nodes.items():
            if start:
                self._step[nodes[start[:-1]], letters[start[-1]]] = k
        for p, k in number.items():
            if len(p) == 1:
                self._single[ord(p)] = k
            else:
                self._piece[nodes[p]] = k

    def in_words(self, words: list[str], size: int) -> np.ndarray:
        """The piece of each span of words that all have ``size`` characters; -1 where there is none."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), size)
        letters = self._letter[characters]
        out = np.empty((len(words), len(_spans(size, self.longest))), np.int32)
        node = np.ones_like(letters)
        for length, columns in enumerate(_columns(size, self.longest), 1):
            node = self._step[node[:, : size - length + 1], letters[:, length - 1 :]]
            out[:, columns] = self._single[characters] if length == 1 else self._piece[node]
        return out


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Pieces:
    """The lower-case pieces of a vocabulary file, read once in each Python worker."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(k).lower() for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k))}
    return Pieces({p: k for k, p in enumerate(sorted(p for p in pieces if p), 1)})


@lru_cache(maxsize=None)
def _spans(size: int, longest: int) -> list[tuple[int, int]]:
    return [(i, j) for j in range(1, size + 1) for i in range(max(0, j - longest), j)]


@lru_cache(maxsize=None)
def _columns(size: int, longest: int) -> list[list[int]]:
    """For each length, where its spans stand in ``_spans``, by their start."""
    place = {span: k for k, span in enumerate(_spans(size, longest))}
    return [[place[i, i + n] for i in range(size - n + 1)] for n in range(1, min(size, longest) + 1)]


def words_of(text: str) -> list[str]:
    return regex.findall(LETTERS, text.lower())


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words cut into parts, and the word that each part is from."""
    parts = [(k, w[a : a + LONGEST_WORD]) for k, w in enumerate(words) for a in range(0, len(w), LONGEST_WORD)]
    return [part for _, part in parts], np.array([k for k, _ in parts], np.int64)


def _lattices(words: list[str], vocabulary: Pieces) -> Iterator[tuple[list[int], int, np.ndarray]]:
    """Words of one length at a time: their places, the length, and the piece of each span (-1: none)."""
    by_size: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_size.setdefault(len(word) + 1, []).append(k)
    for size, places in by_size.items():
        yield places, size, vocabulary.in_words([START + words[k] for k in places], size)


def _forward(size: int, spans: list[tuple[int, int]], chance: np.ndarray) -> np.ndarray:
    """Summed probability of each word's beginnings; ``chance`` is by word, span and language."""
    ahead = np.zeros((chance.shape[0], size + 1, chance.shape[2]))
    ahead[:, 0] = 1
    for k, (i, j) in enumerate(spans):
        ahead[:, j] += ahead[:, i] * chance[:, k]
    return ahead


def _chances(table: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Probabilities of spans; the row after the last piece, for spans that are none, is zero."""
    return np.vstack([table, np.zeros(table.shape[1])])[pieces]


def log_likelihoods(words: list[str], vocabulary: Pieces, table: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.zeros((len(words), table.shape[1]))
    parts, owner = _parts(words)
    for places, size, pieces in _lattices(parts, vocabulary):
        np.add.at(out, owner[places], np.log(_forward(size, _spans(size, vocabulary.longest), _chances(table, pieces))[:, -1]))
    return out


@dataclass(eq=False)
class LanguageModel:
    """Piece probabilities, a row a piece and a column a language."""

    languages: list[str]
    table: np.ndarray
    path: str


def _expected(model: LanguageModel):
    """Expected uses of each piece, from words with their language and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.path)
        total = np.zeros_like(model.table)
        for batch in in_slices(batches, 4096):
            words, owner = _parts(batch.column("word").to_pylist())
            column = np.array([model.languages.index(x) for x in batch.column("language").to_pylist()], np.int64)[owner]
            uses = batch.column("uses").to_numpy(zero_copy_only=False)[owner]
            for places, size, pieces in _lattices(words, vocabulary):
                spans = _spans(size, vocabulary.longest)
                chance = _chances(model.table, pieces)[np.arange(len(places)), :, column[places]][:, :, None]
                ahead = _forward(size, spans, chance)[:, :, 0]
                after = np.zeros_like(ahead)
                after[:, size] = uses[places] / ahead[:, size]
                for k, (i, j) in reversed(list(enumerate(spans))):
                    after[:, i] += after[:, j] * chance[:, k, 0]
                for k, (i, j) in enumerate(spans):
                    used = pieces[:, k] >= 0
                    np.add.at(total, (pieces[used, k], column[places][used]), (ahead[:, i] * chance[:, k, 0] * after[:, j])[used])
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "uses"])

    return run


def fit_languages(texts: DataFrame, path: str, text_col: str = "text", label_col: str = "lang", per_language: int = 1000,
                  passes: int = 3) -> LanguageModel:
    """Piece probabilities from labelled texts, at most ``per_language`` different texts of each language.

    ``path`` names a sentencepiece model, of which only the piece list is used.  The texts are
    chosen by a hash of their content; copies count once.  Rows without a label or text are left out.
    """
    labelled = texts.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(label_col).alias("language"), F.col(text_col).alias("text"))
    labelled = labelled.withColumn("order", F.xxhash64("text"))
    least = labelled.select("language", "order").distinct()
    for group in (["language", F.pmod("order", F.lit(256))], ["language"]):  # no task ranks all texts of a language
        least = least.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("order"))).where(F.col("n") <= per_language)
    limits = least.groupBy("language").agg(F.max("order").alias("limit"))
    chosen = labelled.join(F.broadcast(limits), "language").where("order <= limit").dropDuplicates(["language", "order"])
    words = chosen.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
    words = store(words.groupBy("language", "word").agg(F.count("*").alias("uses")), "language")
    languages = sorted(r["language"] for r in words.select("language").distinct().collect())
    size = _vocabulary(path).count
    model = LanguageModel(languages, np.full((size, len(languages)), 1 / size), path)
    for _ in range(passes if languages else 0):
        counts = words.mapInArrow(_expected(model), "piece long, language long, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        table = np.full(model.table.shape, 0.01)
        table[counts["piece"], counts["language"]] += counts["uses"]
        model = LanguageModel(languages, table / table.sum(0), path)
    return model


class _Scorer:
    """Scores texts word by word; results are kept by word up to a bound."""

    def __init__(self, model: LanguageModel):
        self.model, self.vocabulary = model, _vocabulary(model.path)
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1 << 12, len(self.model.languages)))

    def totals(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = list(set().union(*texts) - self.places.keys())
        if len(self.places) + len(new) > MEMO_WORDS:
            self._clear()
            new = list(set().union(*texts))
        first = len(self.places)
        while len(self.scores) < first + len(new):
            self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
        for at in range(0, len(new), 4096):
            self.scores[first + at : first + len(new[: at + 4096])] = log_likelihoods(new[at : at + 4096], self.vocabulary, self.model.table)
        self.places.update(zip(new, range(first, first + len(new)), strict=True))
        return [self.scores[np.fromiter(map(self.places.__getitem__, t), np.int64, len(t))].sum(0) for t in texts]


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of the same name.

    ``score`` is the posterior of the predicted language, all being equally likely before.  A text
    without letters (NULL and empty ones too) is ``und`` with score 0; so is all text if the model
    knows no language.  Of languages that are equally likely, the first by name is predicted; equal
    texts get equal results.  Only the texts pass through Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, languages = kept_in_worker(_Scorer, shared.value), shared.value.languages
        for batch in batches:
            found, scores = [], []
            for start in range(0, len(batch), 256):
                texts = [words_of(t) if t and languages else [] for t in batch.slice(start, 256).to_pylist()]
                for words, total in zip(texts, scorer.totals(texts), strict=True):
                    best = int(total.argmax()) if words else 0
                    found.append(languages[best] if words else "und")
                    scores.append(float(1 / np.exp(total - total[best]).sum()) if words else 0.0)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    new = ["lang_pred", "score"]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in new)).alias("row")
    predicted = predict.asNondeterministic()(F.col(text_col))  # so that a filter on the result doesn't predict again
    return docs.select(row, predicted.alias("found")).select("row.*", *(f"found.{c}" for c in new))
