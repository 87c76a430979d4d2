"""Predict the industry of layoff reports that no rule could label.

After peer imputation and the manual overrides some cleaned reports still
have no industry.  A multinomial Naive Bayes model (Spark ML, trained in a
distributed pass over the labelled reports) learns from the words of the
company name, the location, the country and the funding stage; companies
mostly keep one industry, so name words carry most of the signal.

Features are hashed term counts, so the feature space does not grow with
the number of companies.  The result lists every unlabelled report with the
predicted industry and the model's probability for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import FOLDED
from tablewash.plans import layoffs as job
from tablewash.sources.schemas import LAYOFFS_COLUMNS
from tablewash.sources.tables import materialize

#: Hashed feature dimension.  Training keeps one dense vector of this size per
#: industry in every task, so it stays small: 2^14 doubles x industries is a few MB.
NUM_FEATURES = 1 << 14


def _words(c: str, tag: str) -> Column:
    """Lower-case words of a text column, each prefixed by ``tag``."""
    parts = F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{N}]+")
    words = F.filter(parts, lambda w: F.length(w) > 0)
    return F.transform(words, lambda w: F.concat(F.lit(f"{tag}:"), w))


def with_tokens(df: DataFrame) -> DataFrame:
    """Add the ``tokens`` array the model reads."""
    tokens = F.concat(
        _words("company", "company"),
        _words("location", "location"),
        F.array(F.concat(F.lit("country:"), F.lower(F.coalesce("country", F.lit(""))))),
        F.array(F.concat(F.lit("stage:"), F.lower(F.coalesce("stage", F.lit(""))))),
    )
    return df.withColumn("tokens", tokens)


def labelled(clean_df: DataFrame) -> DataFrame:
    """Reports with a non-empty industry: the training rows."""
    return clean_df.filter(F.col("industry").isNotNull() & (F.trim("industry") != ""))


def unlabelled(clean_df: DataFrame) -> DataFrame:
    """Reports still without an industry: NULL, or blank after trimming."""
    return clean_df.filter(F.col("industry").isNull() | (F.trim("industry") == ""))


def train(train_df: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit the tokens -> industry pipeline on labelled rows."""
    indexer = StringIndexer(inputCol="industry", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                    modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb]).fit(with_tokens(train_df))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``predicted_industry`` and its ``probability`` for each row of ``df``."""
    labels = model.stages[0].labels
    # Score with the feature and classifier stages only: the label indexer
    # would drop rows whose industry is missing, which are the ones to predict.
    scored = PipelineModel(model.stages[1:]).transform(with_tokens(df))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("probability", F.array_max(vector_to_array("probability")))


def predict_missing_industry(clean_df: DataFrame) -> DataFrame:
    """Every unlabelled report with a predicted industry, trained on the labelled ones.

    Each comes with all columns of ``clean_df``, so it can be matched to its report.
    With no labelled report there is nothing to learn from, and the
    unlabelled reports are listed with NULL predictions.
    """
    cols = clean_df.columns
    train_rows = labelled(clean_df)
    if train_rows.isEmpty():
        return unlabelled(clean_df).select(
            *cols, F.lit(None).cast("string").alias("predicted_industry"),
            F.lit(None).cast("double").alias("probability"))
    out = predict(train(train_rows), unlabelled(clean_df))
    return out.select(*cols, "predicted_industry", F.round("probability", 4).alias("probability"))


def run_predict_missing_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unlabelled report with a predicted industry, trained on the labelled ones, over the
    feeds in ``source_dir``.

    Reports without a head count and percentage are predicted too.  The imputed rows are stored
    once, as training and scoring read them several times.
    """
    src = job.read_sources(spark, source_dir)
    imputed = job.fix_locations(job.clean_before_drop(src), src.location_fixes, FOLDED)
    return predict_missing_industry(materialize(imputed.select(*LAYOFFS_COLUMNS)))
