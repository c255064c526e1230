"""From raw documents to the tokens of a training corpus.

Each stage works on what the stage before kept, written as Parquet in the
folder that ``spark.checkpoint.dir`` names, so a lost executor costs no more
than part of one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorshed.llm.bpe import encode_and_decode, vocabulary_file
from motorshed.llm.decontamination import drop_contaminated
from motorshed.llm.exact_dedup import drop_exact_duplicates
from motorshed.llm.near_dedup import drop_near_duplicates
from motorshed.llm.quality import keep_good
from motorshed.llm.queries import VOCABULARY, table
from motorshed.llm.storage import shared_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    tokens = encode_and_decode(docs, vocabulary_file(VOCABULARY))
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the last stage's table."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
