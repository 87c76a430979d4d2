import hashlib
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewash.llm import bpe, language, packing, token_counts
from tablewash.llm.rows import kept_in_worker

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
#: Invented texts with control characters, special tokens written out, and odd spacing.
TEXTS = [None, "", " ", "Plain words, and don't!", "<|endoftext|>hi <|startoftext|>", "a\x1cb \x1f c\0", "ΑΣ ΣΑΣ é x ́y", "日本語 🎉👍🏽",
         "\t\n  x \n\n  y ", "ab" * 400, "!" * 90, "Ⅷ ½ x² İ ß ﬁ", "a <|endoftext|>  b", "</w> a</w>b", "word " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


def test_tokens_and_decoding_equal_the_library(docs):
    path = bpe.tokenizer_path(WORDS)
    library = Tokenizer.from_file(path)
    for row in bpe.decode_tokens(bpe.encode_texts(docs, path), path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded.decode() == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text(st.sampled_from("aehinorst'.E1 é"), max_size=40))
def test_any_text_encodes_as_in_the_library(text):
    path = bpe.tokenizer_path(WORDS)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids if text else []
    assert np.frombuffer(bpe.byte_pairs(path).encode(text), "<u4").tolist() == ids


def test_counts_equal_the_library_and_are_stored(spark, docs, tmp_path):
    path, cache = bpe.tokenizer_path(BYTES), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        found = token_counts.count_tokens(docs.union(docs.limit(5)), path, cache).collect()
        assert len(found) == len(TEXTS) + 5
        assert {r.id: (r.n_bytes, r.n_tokens) for r in found} == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in TEXTS})
    other = spark.createDataFrame([(1, hashlib.sha256(b"new").hexdigest())], "doc_id long, text string")
    token_counts.count_tokens(other, path, cache)
    assert spark.read.parquet(cache).count() == stored.count() + 1
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0


def test_pieces_cover_each_documents_tokens(docs):
    path = bpe.tokenizer_path(WORDS)
    library = Tokenizer.from_file(path)
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            expected.add((i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    packed = packing.pack_documents(docs, path, capacity=64)
    assert {tuple(r)[:5] for r in packed.collect()} == expected
    assert packed.count() == len(expected)


def test_a_worker_lets_an_encoder_go_when_the_next_stage_builds_its_own():
    encoder = weakref.ref(bpe.byte_pairs(bpe.tokenizer_path(WORDS)))
    assert bpe.byte_pairs(bpe.tokenizer_path(WORDS)) is encoder()
    path = bpe.tokenizer_path("piece_bpe_32k.model")
    model = language.LanguageModel(["en"], np.ones((language._vocabulary(path).count, 1)), path)
    scorer = kept_in_worker(language._Scorer, model)
    assert encoder() is None and kept_in_worker(language._Scorer, model) is scorer
