"""Text quality by a Naive Bayes support vector classifier over byte n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.llm import nbsvm
from motorshed.llm.hashing import chunks, hash_words, hashed_grams

#: Labelled texts that a classifier is fitted on at most: those whose ids have the lowest hashes.
TRAINING_ROWS = 8000

#: Bytes of an n-gram and the number of hashed features.
GRAM_BYTES, FEATURES = 4, 2**18

#: Chance from which a text counts as good.
GOOD = 0.5

Features = Callable[[pa.Array], list[np.ndarray]]


def quality_features(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct byte n-grams, letter case kept, and whether words repeat at once.

    Two features above the hashed ones say that a word follows itself, and that it
    does so twice in a row: n-grams of words that differ in every text but
    share their pattern.
    """
    grams = hashed_grams(texts, GRAM_BYTES, FEATURES - 2)
    words = hash_words(texts)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    twice = again.copy()
    twice[1:] &= again[:-1]
    once_before, twice_before = (np.concatenate([[0], np.cumsum(x)]) for x in (again, twice))
    # A text's first word has nothing before it, its second only one word.
    pairs = once_before[words.bounds[1:]] - once_before[np.minimum(words.bounds[:-1] + 1, words.bounds[1:])]
    triples = twice_before[words.bounds[1:]] - twice_before[np.minimum(words.bounds[:-1] + 2, words.bounds[1:])]
    return [np.concatenate([g, np.flatnonzero([p > 0, t > 0]) + FEATURES - 2]) for g, p, t in zip(grams, pairs, triples, strict=True)]


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The same texts in parts of bounded size, since a batch of long ones may be large."""
    return (part["text"] for part in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def train(
    documents: DataFrame,
    labels: DataFrame,
    features: Features,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "label",
    max_rows: int = TRAINING_ROWS,
) -> nbsvm.Model:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the id and a label of 0 or 1; rows without either are left
    out. The texts stay on the cluster: the driver gets the numbers of the
    features that the chosen documents have.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).filter("y in (0, 1)").dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "y").limit(max_rows)
    find = F.arrow_udf(lambda texts: pa.array([x for part in _parts(texts) for x in features(part)], pa.list_(pa.int32())), "array<int>")
    found = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    # However often a row or a label is repeated, the driver gets it once.
    found = found.select("id", "y", find("text").alias("features")).groupBy("id", "y", F.xxhash64("features").alias("same")).agg(F.min("features").alias("features"))
    table = found.toArrow().sort_by([("id", "ascending"), ("y", "ascending"), ("same", "ascending")])
    return nbsvm.fit([np.asarray(x.values) for x in table["features"]], table["y"].to_numpy(), FEATURES)


def scorer(spark: SparkSession, model: nbsvm.Model, features: Features) -> Callable[[Column], Column]:
    """The function of a text column that gives each text's chance of label 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        margins = [shared.value.margin(x) for part in _parts(texts) for x in features(part)]
        return pa.array(shared.value.chance(np.array(margins)), pa.float64())

    return F.arrow_udf(score, "double")


def score_quality(documents: DataFrame, model: nbsvm.Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: the id and ``score``, 0 to 1, the chance that the text is good.

    A null text scores as an empty one, which is as likely good as the model's
    bias says. Repeated rows each get the same score, rows without an id too.
    Nothing but the text is read for the score.
    """
    score = scorer(documents.sparkSession, model, quality_features)
    return documents.select(F.col(doc_id), score(F.col(text)).alias("score"))


def keep_good(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``documents`` that a classifier trained on all of ``labels`` finds good, with all columns unchanged."""
    model = train(documents, labels, quality_features, doc_id, text, label)
    return documents.filter(scorer(documents.sparkSession, model, quality_features)(F.col(text)) >= GOOD)
