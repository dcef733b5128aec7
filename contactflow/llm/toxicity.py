"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

The features are densities of a learned lexicon, how often its words stand near a second
person, and rates of capitals, punctuation and letters masked by symbols.  The lexicon holds
word beginnings that occur in significantly more toxic than other labelled texts, in whatever
language; it, the trees and the isotonic calibration are fitted on a bounded sample of labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import read_table, staged

# At most so many labelled texts are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 5_000
HELD_OUT_FOLD, FOLDS = 0, 5
CALIBRATION_SHARE = 4  # one in so many training rows calibrates and fits nothing else
NEAR_WORDS = 5
TREES, DEPTH = 15, 4

STEMS = (4, 5, 6)  # lengths of the word beginnings in the lexicon
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros vuestro".split())
OPENING = "\"'([{<*_#¿¡«„“‘"
FEATURES = ["hits", "hit_rate", "distinct_hits", "weight_rate", "top_weight", "second_person", "capitals", "punctuation",
            "exclamations", "masked_letters", "length"]

_LETTER, _CAPITAL, _MARK, _DIGIT = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = _LETTER
_KIND[65:91] = _CAPITAL
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = _MARK
_KIND[48:58] = _DIGIT


def words_of(text: str) -> list[str]:
    """Words in lower case, without what opens a quotation or bracket before them."""
    text = text.lower()
    for mark in OPENING:
        if mark in text:
            text = text.replace(mark, " ")
    return text.split()


def text_features(text: str, lexicon: dict[str, float], roots: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for a text; all 0 for an empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    words = words_of(text)
    n, weights, stems, near = len(words) or 1, [], set(), 0
    for at, word in [(i, w) for i, w in enumerate(words) if w[:STEMS[0]] in roots]:
        stem = max((word[:k] for k in STEMS), key=lambda s: lexicon.get(s, 0.0))
        if stem in lexicon:
            weights.append(lexicon[stem])
            stems.add(stem)
            near += not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR_WORDS):at + NEAR_WORDS + 1])
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kind = _KIND[raw]
    counts = np.bincount(kind, minlength=5)
    letters = (kind == _LETTER) | (kind == _CAPITAL)
    masked = np.count_nonzero(letters[:-2] & (kind[1:-1] >= _MARK) & letters[2:]) if len(raw) > 2 else 0
    return [float(len(weights)), len(weights) / n, float(len(stems)), sum(weights) / n, max(weights, default=0.0), near / n,
            counts[_CAPITAL] / len(raw), counts[_MARK] / len(raw), np.count_nonzero(raw == 33) / len(raw), masked / n, math.log1p(n)]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds.

    ``labelled`` has ``text, toxic``.  A stem qualifies when its share of toxic texts exceeds the
    overall share by more than chance explains among all stems tried (a likelihood-ratio test).
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                stems = {word[:k].rstrip(".,;:!?") for word in set(words_of(text)) for k in STEMS if len(word) >= min(k, STEMS[0])}
                texts.update(stems)
                if label:
                    toxic.update(stems)
        yield pd.DataFrame([(stem, n, toxic[stem]) for stem, n in texts.items()], columns=["stem", "texts", "toxic"])

    total, bad = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return {}
    share = bad / total
    stems = labelled.mapInPandas(count, "stem string, texts bigint, toxic bigint").groupBy("stem").agg(
        F.sum("texts").alias("n"), F.sum("toxic").alias("k"))
    p = (F.col("k") + 0.01) / (F.col("n") + 0.02)
    evidence = F.col("k") * F.log(p / share) + (F.col("n") - F.col("k")) * F.log((1 - p) / (1 - share))
    odds = F.log((F.col("k") + 0.5) / (F.col("n") - F.col("k") + 0.5)) - math.log(share / (1 - share))
    marked = stems.where((F.length("stem") >= STEMS[0]) & (p > 2 * share)).select("stem", evidence.alias("evidence"), odds.alias("odds"))
    found = marked.where(F.col("evidence") > math.log(1e5)).orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE)
    return {row.stem: row.odds for row in found.collect()}


def fold(doc_id: Column) -> Column:
    """The fold of a document, 0 to 4; fold ``HELD_OUT_FOLD`` is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(1))


def train(documents: DataFrame, labels: DataFrame, column: str = "score") -> Callable[[DataFrame], DataFrame]:
    """Fit on labelled ``documents`` outside the held-out fold; returns a function that adds the score as ``column``.

    With labels of one kind only, or none, every text gets that share of toxic labels as its
    score (0 without labels).  Null labels are left out; a null text is scored as empty.
    """
    known = labels.where((fold(F.col("doc_id")) != HELD_OUT_FOLD) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS)
    rows = staged(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) == 0
    lexicon = learn_lexicon(rows.where(~calibrates).select("text", "toxic"))
    roots = frozenset(stem[:STEMS[0]] for stem in lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text, lexicon, roots) for text in texts])

    def described(df: DataFrame) -> DataFrame:
        return df.withColumn("__features", array_to_vector(features(F.coalesce("text", F.lit("")))))

    measured = staged(described(rows).select(F.col("toxic").cast("double").alias("toxic"), calibrates.alias("calibrates"), vector_to_array("__features").alias("f")), "features")
    kinds = {(r.calibrates, r.toxic) for r in measured.select("calibrates", "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = measured.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return lambda df: df.withColumn(column, F.lit(share))
    measured = measured.withColumn("__features", array_to_vector("f"))
    trees = GBTClassifier(featuresCol="__features", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7,
                          predictionCol="__class").setProbabilityCol("__odds").setRawPredictionCol("__raw").fit(measured.where("not calibrates"))

    def boosted(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("__tree_score", vector_to_array("__odds")[1]).drop("__class", "__odds", "__raw", "__features")

    calibration = IsotonicRegression(featuresCol="__tree_score", labelCol="toxic", predictionCol=column).fit(boosted(measured.where("calibrates")))
    return lambda df: calibration.transform(boosted(described(df.drop(column)))).drop("__tree_score")


def without_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay."""
    return train(docs, labels, "__toxicity")(docs).where(F.col("__toxicity") < 0.5).select(docs.columns)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The calibrated toxicity of every document, and whether its label was held out."""
    documents = read_table(spark, tables, "documents")
    score = train(documents, read_table(spark, tables, "labels"))
    return score(documents.select("doc_id", "text")).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), F.col("score").cast("double"),
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
