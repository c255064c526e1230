"""Toxic texts behind disguised spelling: a noisy channel restores the words, then a classifier scores them.

A word with digits or signs among its letters, with letters spaced out or drawn
out, is a lattice of letters that may have been meant. The Viterbi path through
it that a character language model finds likeliest replaces the word. Scores
rest on how words begin, since insults share their stems and not their endings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm import nbsvm
from motorshed.llm.hashing import BYTE_VALUES, LOWER, PUNCTUATION, chunks, distinct, hash_words, mix, utf8, weights
from motorshed.llm.quality import FEATURES

#: Chance from which a text counts as toxic.
TOXIC = 0.3

#: Bytes of the beginnings of a word that are its features; words that are shorter than all of them count whole.
BEGINNINGS = (4, 5, 6, 7, 8)

#: Signs that stand for letters in disguised words.
MEANT = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}

#: Words with signs between letters, letters set apart one by one, or a letter three times in a row.
DISGUISED = re.compile(r"(?<!\w)(?:[^\W\d_](?:[ .\-_*][^\W\d_]){3,}(?!\w)|[^\W_]*[^\W\d_][0-9@$!|+*]++[^\W\d_][^\W_]*|[0-9@$!|+*]{1,3}[^\W\d_]{2,}[^\W_]*)|(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")

#: Cost, as a logarithm, of a sign for a letter and of a letter that only repeats the one before.
SIGN_COST, REPEAT_COST = -1.5, -0.5

#: Characters of the disguised words that are remembered; longer ones hardly come back.
REMEMBERED = 64

#: Kinds of letters, with 0 for the edge of a word, and letters of the runs that the language model counts.
LETTERS, RUN = 27, 4
CONTEXTS = LETTERS ** (RUN - 1)
LETTER_OF = np.zeros(256, dtype=np.int64)
LETTER_OF[97:123] = np.arange(1, LETTERS)

#: Letters for which the chances after a shorter run count in those after a longer one.
SHORTER_WEIGHT = 5.0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of letters; all that stands between two words, whatever it is, counts as one edge."""
    counts = np.zeros(LETTERS**RUN, dtype=np.int64)
    for batch in chunks(batches, "text"):
        data, bounds = utf8(batch["text"])
        # An edge between texts, so that no run crosses from one to the next.
        letters = np.insert(LETTER_OF[LOWER[data]], bounds, 0)
        edges = letters == 0
        letters = letters[~(edges & np.concatenate([[False], edges[:-1]]))]
        runs = np.zeros(max(0, len(letters) - RUN + 1), dtype=np.int64)
        for k in range(RUN):
            runs = runs * LETTERS + letters[k : k + len(runs)]
        counts += np.bincount(runs, minlength=LETTERS**RUN)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["run", "n"])


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log chance of a letter (column) after the three before it (row), counted over all of ``documents``."""
    runs = documents.select(F.col(text).alias("text")).mapInArrow(_count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTERS**RUN)
    counts[runs["run"].to_numpy()] = runs["n"].to_numpy()
    chances = np.full((1, LETTERS), 1 / LETTERS)
    for length in range(RUN):
        after = counts.reshape(-1, LETTERS**length, LETTERS).sum(axis=0)
        shorter = np.tile(chances, (len(after) // len(chances), 1))
        chances = (after + SHORTER_WEIGHT * shorter) / (after.sum(axis=1, keepdims=True) + SHORTER_WEIGHT)
    return np.log(chances)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word; letters beyond a to z stay as they are.

    Letters that are set apart one by one may be several words, so the path may
    also put breaks between them.
    """
    plain = re.sub(r"[ .\-_]", "", word.lower())
    apart = len(plain) < len(word)
    # By the last letters: the best score, and what was written as a chain of the last letter and the chain before it.
    paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for sign in plain:
        options = [(sign, 0.0)] if sign not in MEANT else [(letter, SIGN_COST) for letter in MEANT[sign]]
        following: dict[int, tuple[float, tuple]] = {}
        for state, (score, written) in paths.items():
            steps = []
            for letter, cost in options:
                c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                steps.append(((state * LETTERS + c) % CONTEXTS, score + cost + model[state, c], (letter, written)))
                if written and written[0] == letter:
                    steps.append((state, score + cost + REPEAT_COST, written))
                if apart and state % LETTERS:
                    edge = state * LETTERS % CONTEXTS
                    steps.append(((edge * LETTERS + c) % CONTEXTS, score + cost + model[state, 0] + model[edge, c], (letter, (" ", written))))
            for reached, value, letters in steps:
                if reached not in following or value > following[reached][0]:
                    following[reached] = value, letters
        paths = following
    written = max(((score + model[state, 0], written) for state, (score, written) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while written:
        letter, written = written
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Restores whole texts and remembers the short words it has met."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model
        self.short = lru_cache(100_000)(lambda word: restore(word, model))

    def word(self, word: str) -> str:
        return self.short(word) if len(word) <= REMEMBERED else restore(word, self.model)

    def __call__(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.word(m[0]), text)


def word_beginnings(texts: pa.Array, sizes: tuple[int, ...] = BEGINNINGS) -> list[np.ndarray]:
    """Each text's distinct word beginnings of the given numbers of bytes, as sorted numbers below ``FEATURES``."""
    words = hash_words(texts, PUNCTUATION)
    owner, lengths = words.text_of_word(), words.ends - words.starts
    numbers, owners = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for size in sizes:
        long_enough = np.flatnonzero(lengths >= size)
        total = np.zeros(len(long_enough), dtype=np.uint64)
        for k, weight in enumerate(weights(size, seed=5)):
            total += BYTE_VALUES[words.data[words.starts[long_enough] + k]] * weight
        numbers.append(((mix(total) >> np.uint64(32)) * np.uint64(FEATURES) >> np.uint64(32)).astype(np.int32))
        owners.append(owner[long_enough])
    found, owner = np.concatenate(numbers), np.concatenate(owners)
    found = found[np.argsort(owner, kind="stable")]
    bounds = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return [distinct(part) for part in np.split(found, bounds[:-1])] if len(texts) else []


def short_words(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct words that are too short for a beginning, as sorted numbers below ``FEATURES``."""
    words = hash_words(texts, PUNCTUATION)
    short = np.flatnonzero(words.ends - words.starts < min(BEGINNINGS))
    numbers = ((words.hashes[short] >> np.uint64(32)) * np.uint64(FEATURES) >> np.uint64(32)).astype(np.int32)
    bounds = np.searchsorted(short, words.bounds)
    return [distinct(numbers[begin:end]) for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _features(restorer: Restorer, texts: pa.Array) -> list[np.ndarray]:
    """The word beginnings and short words of the restored texts in lower case."""
    restored = pa.array([restorer(t or "").lower() for t in texts.to_pylist()], pa.large_string())
    return [distinct(np.concatenate(parts)) for parts in zip(word_beginnings(restored), short_words(restored), strict=True)]


_restorers: dict[int, Restorer] = {}


def toxic_features(letters: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    """The features of some texts, with one restorer for each worker process and model."""
    if letters.value[0] not in _restorers:
        _restorers.clear()
        _restorers[letters.value[0]] = Restorer(letters.value[1])
    return _features(_restorers[letters.value[0]], texts)


def share_letters(documents: DataFrame, text: str = "text") -> partial:
    """Count the letters of ``documents`` and give the feature function that restores words by them."""
    model = letter_model(documents, text)
    return partial(toxic_features, documents.sparkSession.sparkContext.broadcast((hash(model.tobytes()), model)))


def _score(model: Broadcast, features: partial, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        margins = np.array([model.value.margin(x) for x in features(batch["text"])])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.value.chance(margins))], ["id", "score"])


def score_toxicity(documents: DataFrame, model: nbsvm.Model, features: partial, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: the id and ``score``, 0 to 1, the chance that the text is toxic.

    A null text scores as an empty one. Repeated rows each get the same score,
    rows without an id too. Nothing but the text is read for the score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, shared, features), f"id {kind}, score double").withColumnRenamed("id", doc_id)
