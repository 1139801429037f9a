"""Training a tagger on stored tagger output.

A model learned from stored taggings finds names that the gazetteer lacks.  It is
saved as a table that enrich jobs load as their tagger:

    model = load_tagger(spark, "/models/names")
    enrich_table_with_model(spark, base, load_model=model)

Documents are split by a digest of their key.  A quarter is held out to measure the
model.  The choice between settings is made on a part of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from textenrich.jobs.tagged import taggings
from textenrich.operators.inference import Model, model_labels
from textenrich.operators.learned import decision_list, feature_counts, list_tagger, list_taggers
from textenrich.operators.tokens import stored_sentences
from textenrich.schemas import OUTSIDE
from textenrich.session import kept, scratch_path

# First hexadecimal digits of a key's digest.
HELD_OUT = "0123"
TUNING = "456"
# Settings to choose from (see ``list_tagger``).
DOUBTS = (None, 0.1, 0.5, 2.0)


def _part() -> Column:
    first = F.substring(F.sha2("row_key", 256), 1, 1)
    return F.when(first.isin(*HELD_OUT), "held out").when(first.isin(*TUNING), "tuning").otherwise("training")


def _compare(sents: DataFrame, load_model: Callable[[], Model]) -> DataFrame:
    """Per label, the tokens that have it, that the model gives it, and both."""
    pairs = sents.select(F.explode(F.arrays_zip("labels", model_labels(F.col("words"), load_model).alias("found"))).alias("t"))
    pairs = pairs.groupBy("t.labels", "t.found").agg(F.count("*").alias("n")).toDF("expected", "found", "n")
    sides = F.array(F.struct(F.col("expected").alias("label")), F.struct(F.col("found").alias("label")))
    rows = pairs.select("*", F.explode(F.array_distinct(sides)).alias("side")).select("*", "side.label")
    count = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    has, gets = F.col("expected") == F.col("label"), F.col("found") == F.col("label")
    return rows.where(F.col("label") != OUTSIDE).groupBy("label").agg(
        count(has).alias("expected"), count(gets).alias("found"), count(has & gets).alias("matched")
    )


def best_doubt(sents: DataFrame, decisions: DataFrame, doubts: tuple[float | None, ...] = DOUBTS) -> float | None:
    """The setting whose labels agree best with those of the sentences, the first of equal ones.

    One pass over the sentences tries them all.
    """
    load = list_taggers(decisions, doubts)

    @pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def labels_of_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        label = load()
        for words in batches:
            yield words.map(lambda w: label(list(w)))

    tried = sents.select("labels", F.posexplode(labels_of_all("words")).alias("setting", "found"))
    tokens = tried.select("setting", F.explode(F.arrays_zip("labels", "found")).alias("t")).select("setting", "t.*")
    expected, found = F.col("labels") != OUTSIDE, F.col("found") != OUTSIDE
    counts = tokens.groupBy("setting").agg(
        F.count_if(expected & (F.col("labels") == F.col("found"))).alias("matched"),
        (F.count_if(expected) + F.count_if(found)).alias("all"),
    )
    agreement = {r["setting"]: 2 * r["matched"] / r["all"] if r["all"] else 0.0 for r in counts.collect()}
    return doubts[max(range(len(doubts)), key=lambda i: agreement.get(i, 0.0))]


def load_tagger(spark: SparkSession, folder: str) -> Callable[[], Model]:
    """A saved model, as the enrich jobs take it."""
    doubt = spark.read.schema("doubt double").json(f"{folder}/settings").first()["doubt"]
    return list_tagger(spark.read.parquet(f"{folder}/decisions"), doubt)


def train_tagger(spark: SparkSession, base: str, tagger: str = "ner-std-3", folder: str | None = None) -> DataFrame:
    """Train a model on the newest taggings of one tagger and save it to ``folder``.

    Returns its quality on held-out documents: for each label the tokens ``expected``,
    ``found`` and ``matched``, with precision and recall.  Without ``folder`` the model
    goes to the shared scratch folder.
    """
    folder = folder or scratch_path(spark, "tagger")
    stored = taggings(spark, base).where(F.col("tagger") == F.lit(tagger)).select("row_key", "tokens")
    sents = kept(stored_sentences(stored).select(_part().alias("part"), "words", "labels"))
    counts = kept(feature_counts(sents.where("part <> 'held out'"), "part"))

    tuning = sents.where("part = 'tuning'")
    doubt = best_doubt(tuning, decision_list(counts.where("part = 'training'").drop("part")))

    both = counts.groupBy("feature", "label").agg(F.sum("n").alias("n"))
    decision_list(both).write.parquet(f"{folder}/decisions")
    spark.createDataFrame([(doubt,)], "doubt double").coalesce(1).write.json(f"{folder}/settings")

    quality = _compare(sents.where("part = 'held out'"), load_tagger(spark, folder))
    labels = sents.select(F.explode("labels").alias("label")).where(F.col("label") != OUTSIDE).distinct()
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("expected", "found", "matched")]
    return labels.join(quality, "label", "left").select("label", *counted).select(
        "*", F.try_divide("matched", "found").alias("precision"), F.try_divide("matched", "expected").alias("recall")
    )
