"""Repeated byte strings against a plain search, on made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from motorshed.llm import queries, substrings
from motorshed.llm.substrings import LENGTH, cut_repeats


def plain(rows):
    """(id, bytes, removed, spans, rest) of each row by the definition."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1 if i is not None else 0):
            string = data[at : at + LENGTH]
            first[string] = min(i, first.get(string, i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - LENGTH + 1 if i is not None else 0):
            if first[data[at : at + LENGTH]] < i:
                gone[at : at + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(8)
    word = lambda: "".join(chosen.choices("abcdeé ", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(9)[:LENGTH], text(8), text(20), text(60), "ab" * 60, " " * 70]
    rows = []
    for i in range(120):
        parts = [part for p in chosen.choices(passages, k=chosen.randint(0, 3)) for part in (text(chosen.randint(0, 12)), p[chosen.randint(0, 9) :])]
        rows.append((i * 3, "".join([*parts, text(3)])))
    rows += [(7, None), (8, ""), (9, "x" * 49), (10, "x" * 50), (11, "x" * 120), (12, "é" * 60), (13, "é" * 60), (None, passages[3]), (500, passages[3] + "!")]
    # An id with two texts, one of them twice.
    return [*rows, (600, passages[2]), (600, text(30)), (600, passages[2])]


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 500}, {"bucket_bytes": 2000, "frequent": 0}])
def test_repeats_are_cut_as_defined(spark, rows, options):
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, tag int, hash int").repartition(4)
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(table, **options).collect()), key=str)
    assert found == plain(rows)


def test_digests_and_empty_tables(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, queries.texts_without_repeats(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted(((*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in plain(rows)), key=str)
    assert cut_repeats(table.limit(0)).isEmpty()


def test_suffixes_travel_in_less_space_than_they_overlap():
    made_up = random.Random(3)
    known = ["".join(made_up.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = [" ".join(made_up.choices(known, k=400)) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array([0] * 200), pa.array(texts)], ["id", "tag", "text"])
    splitters = SimpleNamespace(value=(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)))
    blocks = pa.Table.from_batches(substrings._packed(splitters, 1, iter([batch])))
    data, (ids, _, starts, counts, _) = substrings._unpacked(blocks)
    assert blocks.nbytes < 2 * sum(map(len, texts)) < len(data)
    # Every suffix of at least the shortest length is there once.
    assert counts.sum() == sum(len(text) - LENGTH + 1 for text in texts)
    size = counts[0] + LENGTH - 1
    assert data[:size].tobytes().decode() == texts[ids[0]][starts[0] : starts[0] + size]


def test_finding_anchors_takes_little_memory():
    made_up = np.random.default_rng(5)
    data = made_up.integers(97, 107, 3_000_000).astype(np.uint8)
    data[2_000_000:] = data[:1_000_000]
    bounds = np.arange(0, len(data) + 1, 5000)
    tracemalloc.start()
    first, count, anchor = substrings.stretches(data, bounds)
    assert tracemalloc.get_traced_memory()[1] < 40 * len(data)
    tracemalloc.stop()
    covered = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    assert np.array_equal(covered, np.flatnonzero(np.arange(len(data)) % 5000 <= 5000 - LENGTH))
    assert ((anchor >= first) & (anchor <= first + LENGTH - substrings.ANCHOR)).all()


def test_windows_do_not_change_what_is_found(monkeypatch, rows):
    told = [(i, text) for i, text in rows if i is not None and i != 600]
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in told]), pa.array([0] * len(told)), pa.array([t for _, t in told])], ["id", "tag", "text"])
    splitters = SimpleNamespace(value=(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)))
    for window in (substrings.WINDOW, 97):
        monkeypatch.setattr(substrings, "WINDOW", window)
        spans = substrings._sort_bucket(pa.Table.from_batches(substrings._packed(splitters, 1, iter([batch])))).to_pylist()
        gone = {(s["id"], at) for s in spans for at in range(s["begin"], s["end"])}
        assert {i: sum(1 for k, _ in gone if k == i) for i, _ in told} == {i: removed for i, _, removed, _, _ in plain(told)}
