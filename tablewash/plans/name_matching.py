"""Company names that are probably one company spelled differently.

Case and accents are already ignored by the collated reports; this review
goes further and groups names that differ only in punctuation, spacing or a
legal-form suffix (``Acme Inc.``, ``ACME, inc``, ``Ac me``), or in one
letter (``Acmeo Foods``, ``Acmeo Fods``).  Each stored spelling is reduced to
a match key; names sharing a key but forming more than one group, ignoring
case, accents and outer spaces, are reported.

The work runs on distinct spellings (a hash aggregate over the rows first),
so the comparison never sees more rows than there are spellings.  A
misspelled key is found among the keys with one letter left out, so no pairs
of names are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.text import FOLDED, fold, trim_spaces
from tablewash.plans.layoffs import STANDARDIZE_LAYOFF_LABELS_SQL, standardize_labels
from tablewash.plans.sqltext import fold as sql_fold
from tablewash.sources.tables import load_table, store

#: Legal-form words dropped from the end of a name before matching.
LEGAL_SUFFIXES = ["inc", "incorporated", "llc", "ltd", "limited", "corp", "corporation", "co",
                  "company", "gmbh", "ag", "plc", "sa", "sas", "bv", "nv", "oy", "ab", "pty"]


def match_key(c: str | Column) -> Column:
    """Lower-case words of the name, legal suffixes and all punctuation and spaces removed."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.lower(F.regexp_replace(col, r"[^\p{L}\p{N}]+", " "))
    suffix = r"(\s+(" + "|".join(LEGAL_SUFFIXES) + r"))+\s*$"
    core = F.regexp_replace(F.trim(words), suffix, "")
    return F.regexp_replace(core, r"\s+", "")


#: Keys shorter than this are not corrected: one letter is too much of them.
CORRECTED_LENGTH = 6


def corrected_keys(keys: DataFrame) -> DataFrame:
    """``_key`` and ``_better`` for keys that one letter tells from a more frequent key.

    ``keys`` has ``_key`` and ``row_count``.  Two keys are that near when they are equal after
    leaving out at most one letter of each, and one letter is missing, added, different or moved.
    Digits must be the same.  All keys that give one such rest are compared by one aggregate, never in pairs.
    A key whose better key has a better one itself gets that.
    """
    rests = F.transform(F.sequence(F.lit(1), F.length("_key")), lambda n: F.concat(F.substr("_key", F.lit(1), n - 1), F.substr("_key", n + 1)))
    digits = F.regexp_replace("_key", r"\P{N}+", "")
    rest = F.explode(F.array_distinct(F.transform(F.array_append(rests, F.col("_key")), lambda r: F.xxhash64(r, digits)))).alias("rest")
    near = store(keys.filter(F.length("_key") >= CORRECTED_LENGTH).select("_key", "row_count", rest), "near_duplicate_companies")
    best = near.groupBy("rest").agg(F.max(F.struct("row_count", "_key")).alias("best"), F.count("*").alias("keys")).filter("keys > 1")
    letters = lambda c: F.array_sort(F.split(c, ""))
    one_letter = (F.levenshtein("_key", "best._key") <= 1) | (letters(F.col("_key")) == letters(F.col("best._key")))
    found = near.join(best.select("rest", "best"), "rest").filter(one_letter).groupBy("_key").agg(F.max("best").alias("best"))
    found = store(found.select("_key", F.col("best._key").alias("_better")).filter("_key <> _better"), "near_duplicate_companies")
    while True:  # better keys are ever more frequent, so this ends; each turn doubles the steps taken
        further = found.join(found.toDF("_better", "_then"), "_better")
        if further.isEmpty():
            return found
        found = found.join(further.select("_key", "_then"), "_key", "left")
        found = store(found.select("_key", F.coalesce("_then", "_better").alias("_better")), "near_duplicate_companies")


def near_duplicate_companies(raw: DataFrame) -> DataFrame:
    """``match_key, company_label, spelling, row_count, groups`` for probable duplicates.

    A misspelled name has the match key of the more frequent name that it is near to.
    ``company_label`` is the binary-smallest spelling sharing the key,
    ``groups`` the number of names under it that differ by more than case, accents and outer spaces.
    """
    spellings = (raw.filter(F.col("company").isNotNull())
                 .groupBy(F.col("company").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .withColumn("_key", match_key("spelling"))
                 .filter(F.length("_key") > 0))
    spellings = store(spellings, "near_duplicate_companies")
    better = corrected_keys(spellings.groupBy("_key").agg(F.sum("row_count").alias("row_count")))
    spellings = spellings.join(better, "_key", "left").withColumn("_key", F.coalesce("_better", "_key")).drop("_better")
    by_key = Window.partitionBy(fold("_key", FOLDED))
    # dense rank of the trimmed, folded spelling counts the names per key; padding makes no new name
    ranked = spellings.withColumn(
        "_name", F.dense_rank().over(by_key.orderBy(fold(trim_spaces("spelling"), FOLDED))))
    grouped = (ranked
               .withColumn("groups", F.max("_name").over(by_key))
               .withColumn("match_key", F.min("_key").over(by_key))
               .withColumn("company_label", F.min("spelling").over(by_key)))
    return grouped.filter(F.col("groups") > 1).select(
        "match_key", "company_label", "spelling", "row_count", F.col("groups").cast("bigint")
    ).orderBy("match_key", "spelling")


def run_near_duplicate_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """``match_key, company_label, spelling, row_count, groups`` for probable duplicates, over the
    feeds in ``source_dir``.
    """
    return near_duplicate_companies(load_table(spark, source_dir, "layoffs"))


def company_name_families(standardized: DataFrame) -> DataFrame:
    """``company, longer_name, same_place_and_industry``: names that begin another name, up to a space.

    Each name is cut at its spaces and the beginnings are looked up among all names, so a name costs
    as many keys as it has words and no two names are compared.  The last column tells whether some
    report of each agrees in location and industry; it is looked up the same way, from the side of
    the longer name.
    """
    known = standardized.filter(F.col("company").isNotNull()).select("company", "location", "industry").distinct()
    label = F.min("company").over(Window.partitionBy(fold("company")))
    reports = store(known.withColumn("company", label), "company_name_families")
    names = reports.select("company").distinct()
    words = F.split("company", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda n: F.array_join(F.slice(words, 1, n), " "))
    longer = names.filter(F.size(words) > 1).select(F.col("company").alias("longer_name"), F.explode(beginnings).alias("beginning"))
    pairs = store(longer.join(names, fold("beginning") == fold("company")).filter("company <> longer_name").select("company", "longer_name"), "company_name_families")

    place = [fold("location").alias("place"), fold("industry").alias("trade")]
    placed = reports.filter(F.col("location").isNotNull() & F.col("industry").isNotNull()).select("company", *place).distinct()
    of_longer = pairs.join(placed.withColumnRenamed("company", "longer_name"), "longer_name")
    shared = of_longer.join(placed, ["company", "place", "trade"]).select("company", "longer_name").distinct()
    found = pairs.join(shared.withColumn("shared", F.lit(True)), ["company", "longer_name"], "left")
    return found.select("company", "longer_name", F.coalesce("shared", F.lit(False)).alias("same_place_and_industry")).orderBy("company", "longer_name")


def run_company_name_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose whole name begins another one's, over the feeds in ``source_dir``."""
    return company_name_families(standardize_labels(load_table(spark, source_dir, "layoffs")))


#: Names that begin another name, by comparing all pairs.
COMPANY_NAME_FAMILIES_SQL = f"""
WITH r AS (SELECT *, {sql_fold('company')} AS k FROM ({STANDARDIZE_LAYOFF_LABELS_SQL}) WHERE company IS NOT NULL),
n AS (SELECT k, min(company) AS company FROM r GROUP BY 1)
SELECT a.company, b.company AS longer_name,
       EXISTS (SELECT 1 FROM r x, r y WHERE x.k = a.k AND y.k = b.k AND {sql_fold('x.location')} = {sql_fold('y.location')}
               AND {sql_fold('x.industry')} = {sql_fold('y.industry')}) AS same_place_and_industry
FROM n a JOIN n b ON starts_with(b.k, a.k || ' ') ORDER BY 1, 2"""
