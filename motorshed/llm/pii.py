"""Personal data by fixed patterns and a skip-chain conditional random field.

The patterns find what has the full form of an address or number. Every other
word with a digit or an @ is a variable of the field. It shares a potential with
the such word next to it and, over any distance, with the next one that has the
same digits or letters, so that a number found once in full form is also known
where only part of its form is left. The field learns this from bare repeats that
are added to the training texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm.hashing import chunks

KINDS = ("email", "ip", "card", "phone")

#: Documents that the field is trained on at most, hashed features of a word, and the chance from which a word is marked.
TRAINING_ROWS, FEATURES, SURE = 1000, 2**12, 0.9

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")

Span = tuple[int, int, int]

#: Neighbouring words that may together repeat a full form: one for each digit of the longest card number.
REPEAT_WORDS = 19

#: Full forms of a training text that the field is shown bare.
SHOWN = 4

#: Makes another word of the same look.
OTHER = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyz", "3456789012defghijklmnopqrstuvwxyzabc")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long words cost no more than their length."""
    begin, at = 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        begin = at + 1
        if domain:
            yield start, domain.end()
            begin = domain.end()
        at = text.find("@", begin)


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of everything that has the full form, in order; leftmost and not overlapping within a kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if not MARKED.search(text):
        return found
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _core(form: str) -> str:
    """What a full form and its bare repeats have in common: what stands before the @, or the digits."""
    return form[: form.index("@") + 1].lower().lstrip("(<\"'") if "@" in form else re.sub("[^0-9]", "", form)


def _bare(kind: int, form: str) -> set[str]:
    """A full form without the signs that the patterns know it by; a phone number in one word and in its own."""
    if KINDS[kind] == "email":
        name, _, domain = form.partition("@")
        return {f"{name}@{domain.replace('.', '')}"}
    between = {"ip": "-", "card": ".", "phone": " "}[KINDS[kind]]
    return {sign.join(re.findall("[0-9]+", form)) for sign in (between, between.strip())}


def with_repeats(text: str) -> tuple[str, list[Span]]:
    """The text with its spans, followed by bare repeats of some, which are spans too, and by other words of the same look, which are none."""
    known = pattern_spans(text)
    for start, kind, end in known[:SHOWN]:
        for bare in sorted(_bare(kind, text[start:end])):
            other = bare.translate(OTHER)
            if pattern_spans(f"{bare} and {other}"):
                continue
            text += f" and {bare}"
            known.append((len(text) - len(bare), kind, len(text)))
            text += f" and {other} and {other}"
    return text, known


@dataclass
class Graph:
    """The marked words of some texts: place, hashed features, known label (0: none seen) and the two kinds of links."""

    places: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def _features(word: str) -> list[int]:
    """The word's form, exact and with runs shortened, its first and last sign, and how many digits it has."""
    exact = re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", word))
    short = re.sub(r"(.)\1+", r"\1", exact)
    digits = min(20, sum(c == "9" for c in exact))
    return [crc32(x.encode()) % FEATURES for x in ("bias", "e" + exact, "s" + short, f"f{exact[0]}{exact[-1]}", f"n{digits}", f"@{'@' in word}{digits > 0}")]


def _cover(known: list[Span], at: int, start: int, end: int) -> Span | None:
    """The first span from number ``at`` on that shares a character with ``start`` to ``end``."""
    while at < len(known) and known[at][0] < end:
        if known[at][2] > start:
            return known[at]
        at += 1
    return None


def graph(texts: Iterable[str], spans: Iterable[list[Span]]) -> Graph:
    """Variables and links of some texts; no link leaves its text."""
    places, features, labels, near, far = [], [], [], [], []
    for t, (text, known) in enumerate(zip(texts, spans, strict=True)):
        last: dict[str, int] = {}
        full = {_core(text[a:b]): -1 for a, _, b in known}
        repeats: list[tuple[str, int]] = []
        same: list[tuple[int, int]] = []
        run: list[str] = []
        end, at = 0, 0
        mark = MARKED.search(text)
        while mark:
            start = mark.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            gap, end = start - end, mark.end()
            while end < len(text) and not text[end].isspace():
                end += 1
            word, node = text[start:end], len(places)
            while at < len(known) and known[at][2] <= start:
                at += 1
            covers = _cover(known, at, start, end)
            labels.append(covers[1] + 1 if covers else 0)
            if places and places[-1][0] == t and gap <= 1:
                near.append((node - 1, node))
                run = run[1 - REPEAT_WORDS :]
            else:
                run = []
            run.append(_core(word))
            if covers:
                # A part of a full form says nothing about the same digits elsewhere; the whole does.
                core = _core(text[covers[0] : covers[2]])
                if full[core] < 0:
                    full[core] = node
                elif end >= covers[2]:
                    repeats.append((core, node))
            else:
                whole = next((k for k in range(1, len(run) + 1) if len(core := "".join(run[-k:])) >= 4 and core in full), 0) if full else 0
                repeats += [(core, node - k) for k in range(whole)]
                key = run[-1] if len(run[-1]) >= 4 else word.strip(".,;:!?()").lower()
                if not whole and key in last:
                    same.append((last[key], node))
                last[key] = node
            places.append((t, start, end))
            features.append(_features(word))
            mark = MARKED.search(text, end)
        parts = {node for _, node in repeats}
        far += [pair for pair in same if parts.isdisjoint(pair)]
        far += [(full[core], node) for core, node in repeats if full[core] >= 0 and full[core] != node]
    pairs = tuple(np.array(x, dtype=np.int64).reshape(-1, 2) for x in (near, far))
    return Graph(places, np.array(features, dtype=np.int64).reshape(-1, 6), np.array(labels, dtype=np.int64), pairs)


@dataclass
class Field:
    """Potentials: of a feature and label, and of two labels for each kind of link."""

    features: np.ndarray
    links: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def train(seen: Graph, steps: int = 200, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit all potentials by pseudo-likelihood: each word's label given its features and its neighbours' labels."""
    n, size = len(seen.labels), len(KINDS) + 1
    field = Field(np.zeros((FEATURES, size)), np.zeros((2, size, size)))
    if not n:
        return field
    truth = np.eye(size)[seen.labels]
    # The patterns do not know whether a word that repeats a full form is one.
    a, b = seen.links[1].T
    unsure = np.zeros(n, dtype=bool)
    unsure[b[(seen.labels[a] > 0) & (seen.labels[b] == 0)]] = True
    squares = [np.full_like(field.features, 1e-8), np.full_like(field.links, 1e-8)]
    for _ in range(steps):
        scores = field.features[seen.features].sum(axis=1)
        for potential, (a, b) in zip(field.links, (x.T for x in seen.links), strict=True):
            np.add.at(scores, b, potential[seen.labels[a]])
            np.add.at(scores, a, potential.T[seen.labels[b]])
        missing = (truth - _softmax(scores)) / n
        missing[unsure] = 0
        slopes = [np.zeros_like(field.features), np.zeros_like(field.links)]
        np.add.at(slopes[0], seen.features, missing[:, None])
        for slope, (a, b) in zip(slopes[1], (x.T for x in seen.links), strict=True):
            slope += truth[a].T @ missing[b] + missing[a].T @ truth[b]
        for weights, slope, square in zip((field.features, field.links), slopes, squares, strict=True):
            slope -= decay * weights
            square += slope**2
            weights += rate * slope / np.sqrt(square)
    return field


def infer(field: Field, seen: Graph, rounds: int = 12) -> np.ndarray:
    """Each word's chance of each label by loopy message passing; words that a pattern covers keep their label."""
    own = field.features[seen.features].sum(axis=1)
    own[seen.labels > 0] = np.where(np.eye(len(KINDS) + 1)[seen.labels[seen.labels > 0]] > 0, 0.0, -30.0)
    pairs = np.concatenate([seen.links[0], seen.links[1], seen.links[0][:, ::-1], seen.links[1][:, ::-1]])
    kinds = np.repeat([0, 1], [len(x) for x in seen.links])
    potentials = np.concatenate([field.links[kinds], field.links[kinds].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(pairs)), len(pairs) // 2)
    messages = np.zeros((len(pairs), own.shape[1]))
    for _ in range(rounds if len(pairs) else 0):
        beliefs = own.copy()
        np.add.at(beliefs, pairs[:, 1], messages)
        sent = (beliefs[pairs[:, 0]] - messages[back])[:, :, None] + potentials
        top = sent.max(axis=1)
        sent = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    np.add.at(own, pairs[:, 1], messages)
    return _softmax(own) if len(own) else own


def added_spans(field: Field, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the field finds beside the patterns' spans; neighbouring words of one kind are one span."""
    seen = graph(texts, known)
    chances = infer(field, seen)
    found: list[list[Span]] = [[] for _ in texts]
    before = -1
    for node in np.flatnonzero((seen.labels == 0) & (chances[:, 1:].max(axis=1, initial=0) >= SURE)) if len(chances) else []:
        text, start, end = seen.places[node]
        kind = int(chances[node, 1:].argmax())
        if before == node - 1 and found[text] and found[text][-1][1] == kind and start - found[text][-1][2] <= 1:
            start = found[text].pop()[0]
        found[text].append((start, kind, end))
        before = node
    return found


def train_on_texts(texts: list[str]) -> Field:
    """Train on texts as the patterns label them, with bare repeats added."""
    shown = [with_repeats(t) for t in texts]
    return train(graph([t for t, _ in shown], [known for _, known in shown]))


def train_on(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> Field:
    """Train on at most ``max_rows`` different rows with a digit or @, those of the lowest hashes, as the patterns label them."""
    chosen = documents.select(F.xxhash64(doc_id, text).alias("order"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    rows = chosen.select("order").distinct().orderBy("order").limit(max_rows)
    # Of rows that repeat each other, one is sent to the driver.
    texts = [r[0] for r in chosen.join(F.broadcast(rows), "order", "left_semi").groupBy("order").agg(F.min("text").alias("text")).select("text").collect()]
    texts.sort()
    return train_on_texts(texts)


def _find(shared: object, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
    for batch in chunks(batches, "text"):
        texts = [t or "" for t in batch["text"].to_pylist()]
        known = [pattern_spans(t) for t in texts]
        added = added_spans(shared.value, texts, known)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(named, known), kind), pa.array(map(named, added), kind)], ["id", "spans", "added"])


def private_spans(documents: DataFrame, field: Field, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    Returns one row per row of ``documents``: the id, ``spans`` (what has the full
    form) and ``added`` (what the field finds beside them), each in order of
    start, as kind, start and end in characters, end exclusive. A null text
    counts as empty and has none. Repeated rows and rows without an id each get
    their result. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind, spans = texts.schema["id"].dataType.simpleString(), "array<struct<kind:string,start:int,end:int>>"
    return texts.mapInArrow(partial(_find, shared), f"id {kind}, spans {spans}, added {spans}").withColumnRenamed("id", doc_id)
