"""The document jobs over a folder of tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorshed.llm import pii, quality, toxicity
from motorshed.llm.bpe import encode_and_decode, vocabulary_file
from motorshed.llm.centroids import cluster_vectors
from motorshed.llm.decontamination import benchmark_overlap
from motorshed.llm.exact_dedup import exact_duplicates
from motorshed.llm.licenses import license_notices
from motorshed.llm.near_dedup import near_duplicates
from motorshed.llm.paragraph_dedup import repeated_passages
from motorshed.llm.ppm import code_lengths
from motorshed.llm.ranked_search import best_documents
from motorshed.llm.substrings import cut_repeats

#: The vocabulary that token counts refer to.
VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = benchmark_overlap(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, tables, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return exact_duplicates(table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each document, with digests of its tokens and of the text they decode to."""
    found = encode_and_decode(table(spark, tables, "documents"), vocabulary_file(VOCABULARY))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance of being good, from a classifier that never saw the labels of a held-out third."""
    documents, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = quality.in_fold(F.col("doc_id"), 3, 1)
    model = quality.train(documents, labels.filter(~held_out), quality.quality_features, label="quality")
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document has e-mail or IP addresses, card or phone numbers."""
    documents = table(spark, tables, "documents")
    found = pii.private_spans(documents, pii.train_on(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    order = F.array(*map(F.lit, pii.KINDS))
    by_place = F.transform(F.concat("spans", "added"), lambda x: F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("at"), x["kind"].alias("kind"), x["end"].alias("end")))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.array_sort(by_place)).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance of being toxic, from a classifier that never saw the labels of a held-out quarter."""
    documents, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = quality.in_fold(F.col("doc_id"), 4, 2)
    features = toxicity.share_letters(documents)
    model = quality.train(documents, labels.filter(~held_out), features, label="toxic")
    scores = toxicity.score_toxicity(documents, model, features)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log chance by token counts and by PPM; a seventh of the documents is held out of training."""
    held_out = quality.in_fold(F.col("doc_id"), 7, 2)
    found = code_lengths(table(spark, tables, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """The passages that documents share with others, and where each stays."""
    return repeated_passages(table(spark, tables, "documents"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices in each document that has any."""
    return license_notices(table(spark, tables, "documents"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each vector, how tight it is, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(table(spark, tables, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    tight = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    tight = tight.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    clusters = tight.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each of a fixed number of clusters.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents nearest to each benchmark item by the terms they share."""
    return best_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats others with smaller ids, and a digest of what is left."""
    found = cut_repeats(table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
