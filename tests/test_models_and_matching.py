"""The industry model beats the majority label on held-out reports; name matching groups variants."""

from pyspark.sql import functions as F

from tablewash.models import industry
from tablewash.plans import layoffs, name_matching
from tablewash.sources.schemas import LAYOFFS_COLUMNS


def test_industry_model_beats_majority_on_held_out_rows(spark, sf001):
    clean = layoffs.clean_layoffs(layoffs.read_sources(spark, sf001))
    known = industry.labelled(clean).withColumn("_h", F.abs(F.xxhash64("company", "location", "date")) % 5)
    train, test = known.filter("_h != 0").drop("_h"), known.filter("_h = 0").drop("_h")
    model = industry.train(train)
    scored = industry.predict(model, test)
    accuracy = scored.agg(F.avg((F.col("predicted_industry") == F.col("industry")).cast("double"))).first()[0]
    majority = test.groupBy("industry").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > max(0.5, 2 * majority)


def test_prediction_covers_every_unlabelled_row(spark, sf001):
    imputed = layoffs.clean_before_drop(layoffs.read_sources(spark, sf001))
    out = industry.run_predict_missing_industry(spark, sf001)
    assert out.columns == [*LAYOFFS_COLUMNS, "predicted_industry", "probability"]
    assert out.count() == industry.unlabelled(imputed).count()
    assert out.filter(F.col("predicted_industry").isNull()).count() == 0


def test_near_duplicate_companies(spark):
    rows = [("Acme Inc.",), ("ACME",), (" Acme",), ("Acme",), ("Zol's Kitchen",), ("Zols Kitchen",),
            ("Solo",), ("SOLO",), (" Solo ",), (None,), ("...",)]
    df = spark.createDataFrame(rows, "company string")
    out = name_matching.near_duplicate_companies(df).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.match_key, set()).add(r.spelling)
    # the spellings of 'Solo' differ only in case and padding: not reported here
    assert groups == {"acme": {"Acme Inc.", "ACME", " Acme", "Acme"},
                      "zolskitchen": {"Zol's Kitchen", "Zols Kitchen"}}
    assert {r.company_label for r in out if r.match_key == "acme"} == {" Acme"}


def test_misspelled_companies(spark):
    """Invented names, the right one most frequent: a letter missing, added, wrong and swapped; other digits and short names are no misspelling."""
    names = {"Brightwater": 9, "Brigtwater": 2, "Brightwaterr": 3, "BRIGHTWETER Inc": 1, "Brihgtwater": 1, "Brigtwatr": 1,
             "Depot 12345": 5, "Depot 12346": 1, "Acme": 7, "Acne": 1, "Elsewhere": 4}
    df = spark.createDataFrame([(n,) for n, times in names.items() for _ in range(times)], "company string")
    found = name_matching.near_duplicate_companies(df).collect()
    assert {r.match_key for r in found} == {"brightwater"} and len(found) == 6
    assert {r.spelling: r.row_count for r in found} == {n: times for n, times in names.items() if n.lower().startswith("bri")}


def test_prediction_without_labelled_rows(spark):
    from tablewash.sources.schemas import LAYOFFS_SCHEMA

    rows = [("Acme", "Oslo", None, 1, None, None, "Seed", "X", 1)]
    clean = spark.createDataFrame(rows, LAYOFFS_SCHEMA)
    out = industry.predict_missing_industry(clean).collect()
    assert [(r.company, r.predicted_industry) for r in out] == [("Acme", None)]
