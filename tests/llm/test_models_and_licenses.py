import os

import numpy as np

from tablewash.llm import bpe, jobs, language, license_scan, quality


def test_all_segmentations_are_summed():
    vocabulary = language.Pieces({"▁": 1, "▁a": 2, "a": 3, "b": 4, "ab": 5, "▁ab": 6})
    table = np.array([[0.01], [0.1], [0.2], [0.05], [0.3], [0.15], [0.07]])
    by_hand = 0.07 + 0.2 * 0.3 + 0.1 * 0.15 + 0.1 * 0.05 * 0.3
    assert np.allclose(np.exp(language.log_likelihoods(["ab", "c"], vocabulary, table)[:, 0]), [by_hand, 0.1 * 0.01])


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert len(found) > 100
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "123 ?!", "z"), (4, "a" * 5000, "x"), (5, "the and of", "en"), (6, "的 é", None), (7, "² ½ ①", "y"), (5, "the and of", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumnRenamed("score", "lang")
    model = language.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()}
    assert found[1] == found[2] == found[3] == found[7] == ("und", 0.0)
    assert found[5][0] == "en" and all(0 <= s <= 1 for _, s in found.values())
    nothing = language.fit_languages(docs.limit(0), model.path)
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_training(spark):
    """Invented texts: a thousand copies of one leave room for the other; a long run of letters is learned whole."""
    run = "abcdefgh" * 20 + "的"
    docs = spark.createDataFrame([("one two", "en")] * 1000 + [(run, "en"), ("drei", "de")], "text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit_languages(docs, path, per_language=2, passes=1)
    once = language.fit_languages(docs.distinct(), path, passes=1)
    assert model.languages == ["de", "en"] and np.allclose(model.table, once.table)
    assert language.log_likelihoods(["的"], language._vocabulary(path), model.table)[0].argmax() == 1


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = jobs.text_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", None), (3, "!" * 9000, 7)], "doc_id long, text string, quality int")
    described = quality.with_statistics(docs)
    scored = quality.score_quality(described, quality.fit_quality(described)).collect()
    assert [r.score for r in scored] == [0.5] * 3


def test_license_notices_with_small_edits(spark):
    """Invented texts around real license notices."""
    long = license_scan.TEMPLATES["MIT"][1]
    rows = [(1, "some text\nReleased under the MIT License.\nmore"), (2, "é " + long.replace("person", "human person").replace("copy,", "").upper()),
            (3, "the license is under the bed"), (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0. Released under the MIT license")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (6, "MIT")]
    first = next(r for r in found if r.id == 1)
    assert rows[0][1].encode()[first.start : first.stop] == b"Released under the MIT License" and first.coverage == 1


def test_related_licenses_keep_their_own_names():
    """Every notice and whole text gets its own name, also amid invented words; unknown versions get none."""
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    names = lambda text: [m[0] for m in index.scan(np.frombuffer(text.encode(), np.uint8), 0.8, 4)]
    for name, texts in license_scan.TEMPLATES.items():
        for text in texts:
            assert names(f"some words before {text} and some after") == [name]
    assert names("This work is licensed under a Creative Commons Attribution 3.0 International License.") == []
    assert names(license_scan.TEXTS["MIT"][:500]) == []


def test_a_token_may_only_follow_where_merging_leaves_the_border():
    pairs = bpe.byte_pairs(bpe.tokenizer_path("word_bpe_49k.json"))
    assert len(pairs.encode("the")) == 4
