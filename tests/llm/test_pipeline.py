import pyarrow as pa

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.store(stage(spark, docs, sf001), "test_pipeline")
        assert docs.schema.fieldNames() == before.columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.7 * kept[0]
    assert docs.select("doc_id").distinct().count() == kept[-1]
    placed = corpus_pipeline.packed(spark, docs, sf001)
    assert placed.select("doc_id").distinct().count() == kept[-1]


def test_odd_and_empty_tables(spark, odd_dir):
    docs = corpus_pipeline.documents(spark, odd_dir)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.store(stage(spark, table, odd_dir), "test_pipeline")
        table.count()


def table(spark, texts):
    rows = [(i, text, "en", "web", len(text)) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_repeated_passages_of_more_than_50_words_go(spark):
    """Invented texts: a passage of 51 short words goes, one of 50 stays, and so do two short ones in a row."""
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    long, short, left, right = words("a", 51), words("b", 50), words("c", 30), words("d", 30)
    texts = [f"one {long} two", f"three {long} four", f"five {short} six", f"seven {short} eight",
             f"nine {left} {right} ten", f"eleven {left} twelve", f"thirteen {right} fourteen", long]
    found = corpus_pipeline.without_repeats(spark, table(spark, enumerate(texts)), "")
    assert {r.doc_id: r.text for r in found.collect()} == {0: "one  two", 1: "three  four", **dict(enumerate(texts[2:7], 2))}


def test_unrelated_texts_with_missing_or_repeated_ids_stay(spark):
    """Invented texts: only the copy in other case goes."""
    texts = [(None, "red green blue"), (None, "one two three"), (None, "ONE two three"), (7, "up and down"), (7, "left and right"), (None, "")]
    found = corpus_pipeline.one_of_similar(spark, table(spark, texts), "")
    assert sorted(r.text.lower() for r in found.collect()) == ["", "left and right", "one two three", "red green blue", "up and down"]


def test_stages_send_long_texts_to_python_in_short_batches(spark):
    """A batch of 10,000 rows, Spark's default, fills an executor's memory if the texts are long."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    largest = lambda: max(r.n for r in spark.range(0, 6000, 1, 1).mapInArrow(sizes, "n long").collect())
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = table(spark, [(1, "one two three")])
    try:
        for stage, rows, most in ((corpus_pipeline.known_language, 10000, 2000), (corpus_pipeline.one_of_similar, 10000, 2000),
                                  (corpus_pipeline.without_repeats, 0, 2000), (corpus_pipeline.packed, 500, 500)):
            spark.conf.set(setting, rows)
            stage(spark, docs, "")
            assert largest() == most
    finally:
        spark.conf.set(setting, before)
