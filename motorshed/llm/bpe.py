"""Byte pair encoding and decoding of whole columns, with a segment tree over the ranks of adjacent pairs."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from motorshed.llm.hashing import chunks

#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

#: What str.split takes for white space and patterns do not.
CONTROLS = re.compile("[\x1c-\x1f]")

#: Bytes of the pieces that are merged side by side.
STEP_BYTES = 1 << 18

#: Larger than any rank with its place.
NO_PAIR = 1 << 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairRanks:
    """The merges of a vocabulary, to look up many pairs at once."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        """``merges``: left, right and merged token, best first."""
        left, right, self.merged = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        self.order = np.argsort(left << 32 | right, kind="stable")
        self.keys = np.append((left << 32 | right)[self.order], NO_PAIR)
        self.order = np.append(self.order, 0)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` where none merges, or where a side is below zero."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.order[at], NO_PAIR)


def merge_pairs(symbols: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Merge in each row the leftmost pair of lowest rank until no adjacent pair has one.

    ``symbols`` has a piece a row, filled up with -1, which also stands for
    symbols merged into their left neighbour in the result. The leaves of a
    row's segment tree hold each pair's rank and place, so its root is the next
    merge. A merge changes three leaves, each in logarithmic time. All rows
    take their next step together.
    """
    count, width = symbols.shape
    symbols = np.append(symbols, np.full((count, 1), -1), axis=1)
    leaves = 1 << (width - 1).bit_length()
    places = np.arange(width)
    rank = lambda found, at: np.where(found == NO_PAIR, NO_PAIR, found << 32 | at)
    tree = np.full((count, 2 * leaves), NO_PAIR)
    tree[:, leaves : leaves + width] = rank(ranks(symbols[:, :-1], symbols[:, 1:]), places)
    level = leaves
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
    # The place before the first is the empty last one.
    before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        best = tree[rows, 1]
        i = best & 0xFFFFFFFF
        j = after[rows, i]
        k, h = after[rows, j], before[rows, i]
        merged = ranks.merged[best >> 32]
        symbols[rows, i], symbols[rows, j] = merged, -1
        after[rows, i], before[rows, k] = k, i
        tree[rows, leaves + j] = NO_PAIR
        tree[rows, leaves + i] = rank(ranks(merged, symbols[rows, k]), i)
        # Without a pair before, the first leaf is written anew instead.
        has = h < width
        tree[rows[has], leaves + h[has]] = rank(ranks(symbols[rows, h], merged), h)[has]
        nodes = [leaves + i, leaves + j, leaves + np.where(has, h, i)]
        for _ in range(leaves.bit_length() - 1):
            nodes = [x >> 1 for x in nodes]
            for x in nodes:
                tree[rows, x] = np.minimum(tree[rows, 2 * x], tree[rows, 2 * x + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    return symbols[:, :-1]


class WordBpe:
    """A tokenizer whose vocabulary file has words in lower case with a mark at their end.

    Text is composed (NFC), white space runs become one space, letters are
    lower-cased, and the file's pattern cuts out the pieces that are encoded.
    Special tokens are found in the text as it stands.
    """

    def __init__(self, definition: str) -> None:
        file = json.loads(definition)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = [""] * (1 + max(*vocabulary.values(), *special.values()))
        for name, number in [*vocabulary.items(), *special.items()]:
            self.names[number] = name
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = PairRanks([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.inner = np.array([vocabulary[x] for x in byte_letters()])
        self.last = np.array([vocabulary[x + suffix] for x in byte_letters()])
        self.pieces = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], regex.VERSION1)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.special_ids = {name: np.array([number], dtype=np.int32).tobytes() for name, number in special.items()}
        self.known = dict(self.special_ids)

    def _merge(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids, as 32-bit numbers in a row."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            by_width.setdefault(max(4, (len(data) - 1).bit_length()), []).append((piece, data))
        for power, group in by_width.items():
            step = max(1, STEP_BYTES >> power)
            for part in (group[k : k + step] for k in range(0, len(group), step)):
                lengths = np.array([len(data) for _, data in part])
                inside = np.arange(lengths.max()) < lengths[:, None]
                letters = np.frombuffer(b"".join(data for _, data in part), dtype=np.uint8)
                symbols = np.full(inside.shape, -1)
                symbols[inside] = self.inner[letters]
                symbols[np.arange(len(part)), lengths - 1] = self.last[letters[np.cumsum(lengths) - 1]]
                symbols = merge_pairs(symbols, self.ranks)
                ids = symbols[symbols >= 0].astype(np.int32).tobytes()
                ends = np.cumsum(4 * (symbols >= 0).sum(axis=1)).tolist()
                self.known.update((piece, ids[a:b]) for (piece, _), a, b in zip(part, [0, *ends], ends, strict=False))

    def _words(self, text: str) -> list[str]:
        """The text's words, parted by white space, which no token crosses; special tokens are words too."""
        out = []
        for part in self.special.split(text) if "<" in text else [text]:
            if part in self.special_ids:
                out.append(part)
                continue
            # Lower-cased letter by letter: a capital sigma becomes the same small one everywhere.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split also parts at four control characters that patterns take for symbols.
            out += [plain] if CONTROLS.search(plain) else plain.split()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.special_ids)
        known, words = self.known, [self._words(text) for text in texts]
        cut = {word: self.pieces.findall(word) for word in set().union(*words) - known.keys()}
        self._merge(list(set().union(*cut.values()) - known.keys()))
        for word, pieces in cut.items():
            known[word] = b"".join([known[piece] for piece in pieces])
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.int32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' spellings with a space between them, as the file names no other way to join them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_loaded: dict[int, WordBpe] = {}


def _tokenizer(shared: object) -> WordBpe:
    """One tokenizer a worker process, which keeps what it has learnt from task to task."""
    if shared.value[0] not in _loaded:
        _loaded.clear()
        _loaded[shared.value[0]] = WordBpe(shared.value[1])
    return _loaded[shared.value[0]]


def _encode(shared: object, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(shared)
    for batch in chunks(batches, "text"):
        ids = tokenizer.encode([text or "" for text in batch["text"].to_pylist()])
        ends = np.cumsum([0, *map(len, ids)])
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
        yield pa.RecordBatch.from_arrays([batch["id"], column, pa.array([tokenizer.decode(x) for x in ids], pa.string())], ["id", "ids", "decoded"])


def encode_and_decode(documents: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``definition`` is the text of a vocabulary file (see ``vocabulary_file``).
    Returns one row per row of ``documents``: the id, ``ids`` (token ids) and
    ``decoded``. A null or empty text has no tokens and decodes to an empty
    text. Repeated rows and rows without an id each get their result. Other columns
    are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast((hash(definition), definition))
    texts = documents.select(documents[doc_id].alias("id"), documents[text].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    job: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = partial(_encode, shared)
    return texts.mapInArrow(job, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", doc_id)
