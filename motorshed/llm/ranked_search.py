"""The documents that match each of a set of queries best, by a dual-tree search.

Documents are vectors of term weights. Both queries and documents stand in
trees whose nodes hold the largest weight of each term below them, so a pair of
nodes bounds every score between their members. Where the bound is below the
weakest kth score of the node's queries, all those documents are passed over at
once, without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorshed.llm.hashing import PUNCTUATION, chunks, hash_words

#: Documents returned for each query.
BEST = 10

#: Queries searched for in one pass over the documents.
QUERIES = 1000

#: Members of a leaf and children of a node, in both trees.
LEAF, FANOUT = 8, 8

#: Keys under which the number of documents with a term and the length of all documents are counted.
DOCUMENTS, LENGTH = -1, -2


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has each of the sorted ``terms``: text, term and number, and the length of each text in terms."""
    words = hash_words(texts, PUNCTUATION)
    at = np.minimum(np.searchsorted(terms, words.hashes), max(0, len(terms) - 1))
    known = terms[at] == words.hashes if len(terms) else np.zeros(len(words.hashes), dtype=bool)
    keys, times = np.unique(words.text_of_word()[known] * max(1, len(terms)) + at[known], return_counts=True)
    return *np.divmod(keys, max(1, len(terms))), times, np.diff(words.bounds)


def _count(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is, how many have any term, and the length of all."""
    having, documents, length = np.zeros(len(terms), dtype=np.int64), 0, 0
    for batch in chunks(batches, "text"):
        _, term, _, lengths = term_counts(batch["text"], terms)
        having += np.bincount(term, minlength=len(terms))
        documents, length = documents + int(np.count_nonzero(lengths)), length + int(lengths.sum())
    yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, LENGTH, *range(len(terms))]), pa.array([documents, length, *having.tolist()])], ["key", "n"])


class Queries:
    """A tree over queries, and the best documents of each so far."""

    def __init__(self, weights: np.ndarray, best: int) -> None:
        # Queries with the same heaviest term stand together.
        self.order = np.argsort(weights.argmax(axis=1), kind="stable") if weights.size else np.arange(len(weights))
        self.weights, self.best = weights[self.order], best
        self.scores = np.zeros((len(weights), best), dtype=np.int64)
        self.documents = np.zeros((len(weights), best), dtype=np.int64)
        self.levels = tree(self.weights)
        self.terms = [[np.flatnonzero(node) for node in level] for level in self.levels]

    def offer(self, query: int, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.append(self.scores[query], scores), np.append(self.documents[query], documents)
        first = np.lexsort((documents, -scores))[: self.best]
        self.scores[query], self.documents[query] = scores[first], documents[first]

    def weakest(self, level: int, node: int) -> int:
        """The smallest score that may still enter the list of a query below the node; 0 never does."""
        width = LEAF * FANOUT**level
        return max(1, int(self.scores[node * width : (node + 1) * width, -1].min()))


def tree(vectors: np.ndarray) -> list[np.ndarray]:
    """The largest coordinates below each node, from leaves to the root."""
    largest = lambda rows, width: np.maximum.reduceat(rows, np.arange(0, len(rows), width), axis=0)
    levels = [largest(vectors, LEAF)]
    while len(levels[-1]) > 1:
        levels.append(largest(levels[-1], FANOUT))
    return levels


def search(queries: Queries, vectors: np.ndarray, ids: np.ndarray) -> int:
    """Offer each query the documents that may enter its list; returns the number of scores computed."""
    # Documents with the same heaviest term stand together.
    order = np.argsort((vectors * queries.levels[-1][0]).argmax(axis=1), kind="stable") if vectors.size else np.arange(len(vectors))
    vectors, ids = vectors[order], ids[order]
    levels, computed = tree(vectors), 0
    pairs = [(len(queries.levels) - 1, 0, len(levels) - 1, np.arange(1))]
    while pairs:
        level, node, depth, nodes = pairs.pop()
        terms = queries.terms[level][node]
        bounds = levels[depth][np.ix_(nodes, terms)] @ queries.levels[level][node][terms]
        nodes = nodes[bounds >= queries.weakest(level, node)]
        if not len(nodes):
            continue
        if depth or level:
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(levels[depth - 1])]
            children = range(node * FANOUT, min((node + 1) * FANOUT, len(queries.levels[level - 1]))) if level else [node]
            pairs += [(max(0, level - 1), child, max(0, depth - 1), nodes) for child in children]
            continue
        for query in range(node * LEAF, min((node + 1) * LEAF, len(queries.weights))):
            terms, least = np.flatnonzero(queries.weights[query]), max(1, queries.scores[query, -1])
            weights = queries.weights[query][terms]
            able = nodes[levels[0][np.ix_(nodes, terms)] @ weights >= least]
            members = (able[:, None] * LEAF + np.arange(LEAF)).ravel()
            members = members[members < len(vectors)]
            scores = (vectors[np.ix_(members, terms)] @ weights).astype(np.int64)
            computed += len(scores)
            able = scores >= least
            if able.any():
                queries.offer(query, scores[able], ids[members[able]])
    return computed


def _search(terms: np.ndarray, weights: np.ndarray, documents: int, length: int, best: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    queries = Queries(weights, best)
    for batch in chunks(batches, "text"):
        owner, term, times, lengths = term_counts(batch["text"], terms)
        pace = 100 - 75 + 75 * lengths * documents // length
        vectors = np.zeros((batch.num_rows, len(terms)), dtype=weights.dtype)
        vectors[owner, term] = 1_000_000_000 * times // (1000 * times + 8 * pace[owner])
        search(queries, vectors, batch["id"].to_numpy())
    query, place = np.nonzero(queries.scores)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.order[query]), pa.array(queries.documents[query, place]), pa.array(queries.scores[query, place])], ["query", "doc", "score"]
    )


def _block(documents: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """The best documents of some queries: (query, doc, score), the first being its place in ``texts``."""
    words = hash_words(pa.array(texts, pa.string()), PUNCTUATION)
    terms, own = np.unique(words.hashes, return_inverse=True)
    found = documents.select("text").mapInArrow(partial(_count, terms), "key long, n long").groupBy("key").agg(F.sum("n"))
    having = dict(map(tuple, found.collect()))
    n, length = having.get(DOCUMENTS, 0), having.get(LENGTH, 0)
    weight = np.array([floor(1000 * log((2 * n + 2) / (2 * having.get(k, 0) + 1))) for k in range(len(terms))], dtype=np.int64)
    times = np.zeros((len(texts), len(terms)), dtype=np.int64)
    np.add.at(times, (words.text_of_word(), own), 1)
    weights = times * weight
    # Doubles multiply faster and are exact up to 2**53; a term weighs less than a million in a document.
    if not weights.size or int(weights.sum(axis=1).max()) * 1_000_000 < 2**53:
        weights = weights.astype(np.float64)
    ranked = documents.filter("id is not null")
    found = ranked.mapInArrow(partial(_search, terms, weights, n, max(1, length), best), "query long, doc long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", place).filter(F.col("rank") <= best)


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    best: int = BEST,
    block: int = QUERIES,
) -> DataFrame:
    """The ``best`` documents of each query by how often they have its terms, rare terms counting more.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters;
    A-Z are lower-cased. A term's count in a document saturates, the sooner the shorter
    the document. Returns the query's id, ``rank`` (from 1), the document's id
    and ``score`` (a whole number above 0); of equal scores the smaller id comes first.

    Queries are taken in blocks of ``block``, each with a pass over the
    documents. A null or empty text has no terms: such a query has no result and such
    a document is in none. Each row of ``queries`` is a query of its own,
    even if it repeats an id; documents that repeat an id are ranked each. A
    document without an id counts in the statistics but is not ranked. Empty tables
    give an empty result. Other columns are not read.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    kind = queries.schema[query_id].dataType
    shape = f"query long, {query_id} {kind.simpleString()}"
    found = None
    for rows in batched(queries.select(query_id, query_text).toLocalIterator(), block):
        names = queries.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], shape)
        part = _block(texts, [row[1] for row in rows], best).join(F.broadcast(names), "query")
        part = part.select(query_id, F.col("rank").cast("int").alias("rank"), F.col("doc").alias(doc_id), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return queries.sparkSession.createDataFrame([], f"{query_id} {kind.simpleString()}, rank int, {doc_id} long, score long")
    return found
