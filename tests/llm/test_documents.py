"""The document operators against plain definitions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorshed.llm import bpe, nbsvm, pii, ppm, quality, toxicity
from motorshed.llm.components import connected_components
from motorshed.llm.decontamination import benchmark_overlap, drop_contaminated
from motorshed.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from motorshed.llm.licenses import known_notices, license_notices
from motorshed.llm.near_dedup import drop_near_duplicates, near_duplicates, star_links
from motorshed.llm.paragraph_dedup import drop_repeated_passages, edit_distances, paragraph_starts, repeated_passages, similar_links

SHAPE = "doc_id long, text string, id string, row long, node long"


def words(n, seed):
    """Made-up words."""
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghij", k=5)) for _ in range(n)]


def table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 7, 8) for i, t in rows], SHAPE)


@pytest.fixture(scope="module")
def rows():
    base = words(60, 1)
    changed = [*base[:30], "other", *base[31:]]
    long = " ".join(words(3000, 2))
    return [
        (5, " ".join(base)), (3, "\n".join(base)), (9, " ".join(changed)), (4, None), (8, ""), (7, "One two"), (6, "one  TWO"),
        (2, long), (1, long), (1, long), (None, " ".join(base)), (None, None), (10, " ".join(words(60, 3))),
    ]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_exact_duplicates_keep_the_smallest_id(spark, rows):
    for options in ({}, {"block_chars": 3, "address": lambda b: F.xxhash64(b) % 3}):
        found = exact_duplicates(table(spark, rows), **options).collect()
        same = {}
        for i, t in rows:
            same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
        expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids)
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(same)
    left = drop_exact_duplicates(table(spark, rows))
    assert left.columns == ["doc_id", "text", "id", "row", "node"] and left.count() == len(same)


def test_near_duplicates_match_all_pairs(spark, rows):
    found = {r.doc_id: r for r in near_duplicates(table(spark, rows)).collect() if r.doc_id is not None}
    group = {i: i for i, _ in rows if i is not None}
    for (a, s), (b, t) in combinations([(i, shingles(t)) for i, t in rows if i is not None], 2):
        if s and t and 100 * len(s & t) >= 75 * len(s | t):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingles(t)) for i, t in rows if i is not None}
    assert {r.doc_id for r in drop_near_duplicates(table(spark, rows)).collect()} == {None, *group.values()}


def test_star_links_join_what_any_chain_joins():
    chosen = np.random.default_rng(0)
    sets = [np.unique(chosen.choice(30, 20)).astype(np.int64) for _ in range(60)]
    alike = [(a, b) for a, b in combinations(range(60), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]

    def groups(links):
        label = list(range(60))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i in range(60) if label[i] == x) for x in label}

    links = star_links(sets, 75)
    assert groups(links) == groups(alike) and set(map(tuple, map(sorted, links))) <= set(alike)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_benchmark_overlap_finds_every_window(spark):
    item, short = words(15, 5), ["short", "item"]
    benchmark = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(item[3:])), ("s", "Short, item!"), (None, None), ("e", "")], "item_id string, text string")
    rows = [(1, " ".join(words(20, 6) + item[2:14] + words(20, 7))), (2, " ".join(item[:9])), (3, "a SHORT item"), (4, None), (5, " ".join(words(9, 8) + short[:1]))]
    found = {r.doc_id: r for r in benchmark_overlap(table(spark, rows), benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()} == {1: (52, 12, ["a", "b"]), 2: (9, 0, []), 3: (3, 2, ["s"]), 4: (0, 0, []), 5: (10, 0, [])}
    assert [tuple(s) for s in found[1].spans] == [(20, 32)]
    assert {r.doc_id for r in drop_contaminated(table(spark, rows), benchmark).collect()} == {2, 4, 5}
    assert benchmark_overlap(table(spark, rows), benchmark.limit(0)).filter("n_hit > 0").isEmpty()


def test_benchmark_overlap_equals_a_plain_search(spark):
    # Few different words, so that windows repeat and k-grams tie.
    chosen = random.Random(4)
    text = lambda most: " ".join(chosen.choices(["a", "b", "Cé"], weights=[8, 2, 1], k=chosen.randint(0, most)))
    items, rows = [(f"i{k}", text(14)) for k in range(40)], [(k, text(60)) for k in range(150)]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(table(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, document in rows:
        own, hit, names = document.lower().split(), set(), set()
        for name, item in items:
            wanted = item.lower().split()
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            at = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows]
            hit.update(x for k in at for x in range(k, k + size))
            names.update([name] if at else [])
        assert found[i] == (len(own), len(hit), sorted(names))


def test_shared_windows_share_a_fingerprint_though_few_are_kept():
    from motorshed.llm.decontamination import fingerprints, join_spans
    from motorshed.llm.hashing import PUNCTUATION, hash_words

    shared = words(10, 40)
    prints = [set(fingerprints(hash_words(pa.array([" ".join(words(500, a) + shared + words(500, b))]), PUNCTUATION), 10)[1].tolist()) for a, b in ((41, 42), (43, 44))]
    assert len(prints[0] & prints[1]) == 1 and max(map(len, prints)) < 400
    spans = [[(0, 5), (2, 3), (5, 7), (9, 10)], None, [], [(1, 2)]]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    made = pa.array([x and [{"start": a, "end": b} for a, b in x] for x in spans], kind)
    assert [[tuple(s.values()) for s in x] for x in join_spans(made).to_pylist()] == [[(0, 7), (9, 10)], [], [], [(1, 2)]]


def test_patterns_find_full_forms_and_the_field_their_remains():
    # Made-up addresses and numbers.
    text = "x a.b@c.de, 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 call +49 30 1234567 now@"
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.pattern_spans(text)] == [("email", "a.b@c.de"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567")]
    chosen = random.Random(0)
    texts = []
    for _ in range(300):
        number = "".join(chosen.choices("0123456789", k=11))
        texts.append(f"call +{number} or {number} until {chosen.randint(1, 30)}:00 for {chosen.randint(100, 999)} items")
    seen = pii.graph(texts, map(pii.pattern_spans, texts))
    assert len(seen.links[1]) == 300
    field = pii.Field(np.zeros((pii.FEATURES, 5)), np.zeros((2, 5, 5)))
    field.links[1] += 6 * np.eye(5)
    known = [pii.pattern_spans(texts[0])]
    assert [texts[0][a:b] for a, _, b in pii.added_spans(field, texts[:1], known)[0]] == [texts[0][21:32]]
    assert pii.infer(pii.train(seen), seen)[seen.labels == 4].argmax(axis=1).tolist() == [4] * 300


def test_trained_field_finds_bare_repeats():
    # Made-up numbers and addresses.
    chosen = random.Random(1)
    number = lambda n: "".join(chosen.choices("123456789", k=n))
    phone = lambda i: f"+{number(2)} {number(2)} {number(7)}" if i % 2 else f"+{number(11)}"
    texts = [f"call {phone(i)} or mail {words(1, i)[0]}@site.org by {number(2)}:00 for {number(3)} items, order {number(11)}" for i in range(300)]
    field = pii.train_on_texts(texts)
    cases = {
        "call +49 30 1234567 in 30 days, later 49301234567 and order 88712345671": ["49301234567"],
        "call +49 30 1234567 in 30 days, later 49 30 1234567 again": ["49 30 1234567"],
        "order 88712345671 and again 88712345671 in 2024": [],
    }
    found = pii.added_spans(field, list(cases), [pii.pattern_spans(t) for t in cases])
    assert [[t[a:b] for a, _, b in spans] for t, spans in zip(cases, found, strict=True)] == list(cases.values())


def test_classifier_is_right_on_texts_it_has_not_seen(spark):
    rows = [(i, " ".join(words(30, i)) if i % 2 else " ".join(w + "$$" for w in words(30, i))) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, label int")
    documents = table(spark, [*rows, (None, None), (500, "")])
    model = quality.train(documents, labels, quality.quality_features)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(120, 200)) and 0 <= scores[500] <= 1
    assert nbsvm.fit([], np.zeros(0), 4).chance(np.zeros(1))[0] == 0.5


def test_disguised_words_are_restored(spark):
    documents = table(spark, [(i, "the loser was a fool and the rest is less") for i in range(20)] + [(None, None)])
    model = toxicity.letter_model(documents)
    restorer = toxicity.Restorer(model)
    assert [restorer(x) for x in ("l0s3r", "x: l o s e r", "looooser", "f00l", "less is 100")] == ["loser", "x: loser", "loser", "fool", "less is 100"]


def test_toxic_words_are_known_by_their_beginnings():
    # Made-up words: endings differ, stems are shared.
    texts = ["grumbolous x", None, "", "Grumbolish", "grumb grumb"]
    found = toxicity.word_beginnings(pa.array([(t or "").lower() for t in texts]))
    assert [len(x) for x in found] == [5, 0, 0, 5, 2]
    # Seven bytes are the same, and five of them are the short word.
    assert len(set(found[0]) & set(found[3])) == 4 and set(found[4]) < set(found[0]) & set(found[3])
    assert toxicity.word_beginnings(pa.array([], pa.string())) == []


def test_short_words_count_whole():
    found = toxicity.short_words(pa.array(["abc x abc longer", None, "", "x"]))
    assert [len(x) for x in found] == [2, 0, 0, 1] and set(found[3]) < set(found[0])


def test_words_spelled_out_letter_by_letter_are_parted_again(spark):
    # Made-up words, more letters than any word of a language has.
    spoken = words(25, 30)
    documents = table(spark, [(i, " ".join(random.Random(i).sample(spoken, 25))) for i in range(40)])
    restorer = toxicity.Restorer(toxicity.letter_model(documents))
    assert restorer("so: " + " ".join("".join(spoken))) == "so: " + " ".join(spoken)


def test_private_data_in_long_and_crowded_words():
    # Made-up addresses and numbers.
    crowded = "1.2.3.4;" * 9 + "a@b.org"
    known = [pii.pattern_spans(crowded)]
    assert len(known[0]) == 10 and pii.graph([crowded], known).labels.tolist() == [2]
    assert pii._features("1" + "x" * 50 + "@") != pii._features("1" + "x" * 50 + "y")
    card = "4111 1111 1111 1111"
    apart = f"card {card} again " + " ".join(card.replace(" ", ""))
    seen = pii.graph([apart], [[(5, 2, 24)]])
    # To each digit that stands apart, and to the last word of the full form itself.
    assert len(seen.links[1]) == 16 + 1


def test_training_sends_repeated_rows_once(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(pii, "train_on_texts", sent.extend)
    monkeypatch.setattr(nbsvm, "fit", lambda rows, labels, size: sent.extend(labels.tolist()))
    documents = table(spark, [(1, "call 1")] * 50 + [(2, "call 2"), (3, None)])
    pii.train_on(documents)
    quality.train(documents, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int"), quality.quality_features)
    assert sent == ["call 1", "call 2", 1, 0]


def test_ppm_chances_add_up_and_counts_are_exact(spark):
    contexts = np.array([0x6162, 0x206162, 0x7A6162, 0x797A6162], dtype=np.int64)
    grams = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = np.random.default_rng(0).integers(0, 30, len(grams)) * (np.arange(len(grams)) % 11 == 0)
    pairs = np.zeros((256, 256))
    np.add.at(pairs[0x62], grams & 255, counts)
    assert np.allclose((10 ** ppm.predict(grams, counts, pairs)).reshape(4, 256).sum(axis=1), 1)
    rows = [(1, "A b a"), (2, "a c"), (3, None), (4, "zz a")]
    found = {r.doc_id: r for r in ppm.code_lengths(table(spark, rows), F.col("doc_id") < 4).collect()}
    # Training tokens: a 3, b 1, c 1 and three ends; 4 kinds.
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in found.items()} == {1: (4, 4, 8), 2: (3, 3, 8), 3: (1, 1, 8), 4: (3, 2, 8)}
    assert found[4].base_score == pytest.approx(np.log10(1 / 13) + 2 * np.log10(4 / 13))
    assert found[4].score < found[2].score < 0


def test_ppm_shares_values_in_little_space():
    made_up = np.random.default_rng(4)
    keys = np.unique(made_up.integers(0, 2**40, 200_000))
    values = np.round(made_up.normal(size=len(keys)), 3)
    shared = pickle.loads(pickle.dumps(ppm.Shared(pa.table({"key": keys, "score": values}))))
    assert len(pickle.dumps(shared)) < 12 * len(keys)
    asked = np.concatenate([keys, keys[:5], [2**41, 2**41, 2**42]])
    (sums,), rest = shared.sums(asked, np.repeat([0, 1], [len(keys), 8]), 2)
    assert np.allclose(sums, [values.sum(), values[:5].sum()])
    assert rest.to_pylist() == [[], [{"key": 2**41, "times": 2}, {"key": 2**42, "times": 1}]]


@pytest.mark.parametrize("limit", [0, 40])
def test_ppm_scores_do_not_depend_on_what_is_shared(spark, monkeypatch, limit):
    rows = [(i, " ".join(f"word{i * k % 7}" for k in range(i))) for i in range(12)] + [(12, None)]
    score = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in ppm.code_lengths(table(spark, rows), F.col("doc_id") % 3 > 0).collect()}
    usual = score()
    monkeypatch.setattr(ppm, "SHARED_WORDS", limit)
    monkeypatch.setattr(ppm, "SHARED_CONTEXTS", limit)
    assert {i: pytest.approx(values) for i, values in usual.items()} == score()


def test_ppm_contexts_reach_across_words(spark):
    from motorshed.llm.hashing import hash_words

    grams, owner = ppm.text_symbols(hash_words(pa.array(["Ab \n c", None])))
    text = b"\0" * 5 + b" ab c \0"
    assert [g.to_bytes(7, "big") for g in grams.tolist()] == [text[k : k + 7] for k in range(6)] + [b"\0" * 5 + b" \0"]
    assert owner.tolist() == [0] * 6 + [1]
    base = words(200, 20)
    mixed = random.Random(0).sample(base, len(base))
    found = {r.doc_id: r for r in ppm.code_lengths(table(spark, [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(mixed))]), F.col("doc_id") == 1).collect()}
    assert found[3].base_score == pytest.approx(found[2].base_score) and found[3].score < 1.2 * found[2].score


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.vocabulary_file("word_bpe_49k.json")
    expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    chosen = random.Random(1)
    texts = ["".join(chosen.choices("aAbZ 's.é!ΣẞİǅI09²\x1c\x85\n中한😀<>|", k=chosen.randint(0, 40))) for _ in range(300)]
    texts += ["x" * 3000, "<|endoftext|>A", "It's THE  end<|endoftext|>"]
    found = {r.doc_id: r for r in bpe.encode_and_decode(table(spark, [*enumerate(texts), (999, None)]), definition).collect()}
    for i, text in enumerate(texts):
        ids = expected.encode(text, add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (ids, expected.decode(ids, skip_special_tokens=False))
    assert (found[999].ids, found[999].decoded) == ([], "")


def test_license_notices(spark):
    rows = [(1, "x " * 50 + "Licensed under the Apache License, Version 2.0."), (2, "released\nUNDER the MIT license"), (3, None), (4, "the MIT campus"), (None, "Licensed under CC BY-NC 4.0")]
    assert {(r.doc_id, r.license, r["at"]) for r in license_notices(table(spark, rows)).collect()} == {(1, "Apache-2.0", 50), (2, "MIT", 0), (None, "CC-BY-NC-4.0", 0)}


def test_each_of_several_licenses_is_found(spark):
    pairs = [("Licensed under the Apache License, Version 2.0", "Apache-2.0"), ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0")]
    rows = [(i, f"{notice}. Released under the MIT License.") for i, (notice, _) in enumerate(pairs)]
    found = {(r.doc_id, r.license) for r in license_notices(table(spark, rows)).collect()}
    assert found == {(i, name) for i, (_, other) in enumerate(pairs) for name in ("MIT", other)}


def test_license_texts_and_headers_are_told_apart(spark):
    notices = known_notices()
    found = {}
    for r in license_notices(table(spark, [(i, f"x y {text} z") for i, (_, text) in enumerate(notices)])).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert [found[i] for i in range(len(notices))] == [{name} for name, _ in notices]


def test_repeated_passages_are_found_wherever_they_stand(spark):
    shared, near = words(60, 11), words(120, 12)
    changed = [*near[:60], "other", *near[61:]]
    rows = [
        (1, "é " + " ".join(words(20, 13) + shared)), (2, " ".join(shared[:9]) + "\n" + " ".join(shared[9:] + words(20, 14))), (3, " ".join(near)), (4, "so\n" + " ".join(changed)),
        (5, " ".join(words(70, 15))), (6, " ".join(shared[:20])), (7, None), (None, " ".join(shared)), (8, ""), (9, "again " * 200), (9, " ".join(words(80, 16))),
    ]
    found = repeated_passages(table(spark, rows)).collect()
    texts = dict(rows)
    assert {(r.doc_id, r.kept) for r in found} == {(1, True), (2, False), (3, True), (4, False)}
    for r in found:
        part = texts[r.doc_id][r.begin : r.end]
        assert len(part.split()) == r.n_words >= 25 and " ".join(part.split()) in " ".join(shared if r.doc_id < 3 else texts[r.doc_id].split())
    left = {r.doc_id: r.text for r in drop_repeated_passages(table(spark, rows)).collect()}
    cut = next(r for r in found if r.doc_id == 2)
    assert left[2] == texts[2][: cut.begin] + texts[2][cut.end :]
    assert all(left[i] == texts[i] for i in (1, 3, 5, 6, 7, 8)) and len(left[4]) < len(texts[4])


def test_near_copies_of_passages_are_found(spark):
    rows = []
    for i in range(200):
        passage, place = words(60, 100 + i), random.Random(i).randrange(60)
        changed = [*passage[:place], "other", *passage[place + (i % 3 > 0) :]]
        rows += [(2 * i, " ".join(words(30, 1000 + i) + passage)), (2 * i + 1, " ".join(changed + words(30, 2000 + i)))]
    found = {r.doc_id: r for r in repeated_passages(table(spark, rows)).collect()}
    assert len(found) >= 0.95 * len(rows)
    assert all(r.source_ids == [i - i % 2] for i, r in found.items())


def test_paragraphs_with_one_changed_word_meet():
    from motorshed.llm.hashing import hash_words
    from motorshed.llm.paragraph_dedup import PARAGRAPH_WORDS, _buckets

    def buckets(text):
        found = _buckets(iter([pa.RecordBatch.from_arrays([pa.array([text])], ["text"])]))
        return {x for batch in found for x in batch["bucket"].to_pylist()}

    met = []
    for i in range(400):
        text = words(60, i)
        first = int(paragraph_starts(hash_words(pa.array([" ".join(text)])))[0])
        place = first + 2 + i % (PARAGRAPH_WORDS - 2)
        changed = [*text[:place], "other", *text[place + 1 :]]
        met.append(bool(buckets(" ".join(text)) & buckets(" ".join(changed))))
    assert np.mean(met) >= 0.99


def test_stretches_of_repeated_words_have_few_different_paragraphs():
    from motorshed.llm.hashing import hash_words

    # Made up for this test: words repeated many times, one after another.
    texts = hash_words(pa.array([" ".join(w for word in words(50, i) for w in [word] * 20) for i in range(20)]))
    starts = paragraph_starts(texts)
    shared = {tuple(texts.hashes[x : x + 25]) for x in starts}
    assert len(shared) <= 0.2 * len(texts.hashes)


def test_rows_are_linked_if_a_chain_of_few_edits_joins_them():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    chosen = np.random.default_rng(4)
    meetings, texts = np.repeat(np.arange(20), chosen.integers(1, 12, 20)), []
    for _ in meetings:
        near = texts[-1].copy() if texts and chosen.random() < 0.7 else chosen.integers(0, 50, 12)
        near[chosen.integers(0, 12, 2)] = chosen.integers(0, 50, 2)
        texts.append(np.roll(near, chosen.integers(0, 2)))
    texts = np.array(texts)
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if meetings[i] == meetings[j]]
    exact = np.array([distance(texts[i], texts[j]) for i, j in pairs])
    left, right = np.array(pairs).T
    assert (edit_distances(texts[left], texts[right]) == exact).all()
    assert all(((edit_distances(texts[left], texts[right], most) <= most) == (exact <= most)).all() for most in range(13))

    def groups(links):
        label = list(range(len(texts)))
        for i, j in links:
            label = [label[i] if x == label[j] else x for x in label]
        return {frozenset(k for k, x in enumerate(label) if x == y) for y in label}

    assert groups(similar_links(meetings, texts)) == groups(p for p, d in zip(pairs, exact, strict=True) if d <= 3)
    assert similar_links(meetings[:0], texts[:0]).shape == (0, 2)


def test_unlike_paragraphs_that_begin_alike_are_not_all_compared(monkeypatch):
    from motorshed.llm import paragraph_dedup

    made_up, n = np.random.default_rng(5), 3000
    texts = made_up.integers(0, 20_000, (n, 25))
    texts[:, :4] = range(4)
    # Every tenth is a copy of the one before with three words changed.
    texts[9::10] = texts[8::10]
    texts[9::10, [7, 12, 20]] = made_up.integers(20_000, 30_000, (n // 10, 3))
    compared = []
    stars = paragraph_dedup._star_links
    monkeypatch.setattr(paragraph_dedup, "_star_links", lambda meetings, *rest: compared.append(np.unique(meetings, return_counts=True)[1]) or stars(meetings, *rest))
    links = similar_links(np.zeros(n, dtype=np.uint64), texts)
    assert {tuple(sorted(pair)) for pair in links.tolist()} == {(i - 1, i) for i in range(9, n, 10)}
    assert len(compared) == 2 and (compared[1] ** 2).sum() < 20 * n


def test_every_run_of_49_shared_words_has_a_paragraph():
    from motorshed.llm.hashing import hash_words
    from motorshed.llm.paragraph_dedup import PARAGRAPH_WORDS, paragraph_starts

    for seed in range(100):
        shared, before = words(49, seed), words(seed % 30, seed + 1000)
        texts = [" ".join([*before, *shared, *words(30, seed + 2000)]), " ".join([*words(40, seed + 3000), *shared])]
        found = []
        for text, first in zip(texts, (len(before), 40), strict=True):
            starts = paragraph_starts(hash_words(pa.array([text]))) - first
            found.append({x for x in starts.tolist() if 0 <= x <= 49 - PARAGRAPH_WORDS})
        assert found[0] & found[1]


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    for found in (exact_duplicates(none), near_duplicates(none), license_notices(none), repeated_passages(none), ppm.code_lengths(none, F.lit(True))):
        assert found.isEmpty()


def test_long_texts_are_cut_into_batches():
    from motorshed.llm.hashing import chunks

    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 5, None, "b" * 20, "", "c"])], ["text"])
    assert [b.num_rows for b in chunks(iter([batch]), "text", 6)] == [2, 1, 2]


def test_a_text_stays_though_its_id_is_that_of_a_copy(spark):
    a, b = " ".join(words(40, 21)), " ".join(words(40, 22))
    found = drop_near_duplicates(spark.createDataFrame([("d0", a, 1), ("d1", a, 2), ("d1", b, 3), (None, b, 4)], "doc_id string, text string, place int"))
    assert found.columns == ["doc_id", "text", "place"] and {tuple(r) for r in found.collect()} == {("d0", a, 1), ("d1", b, 3), (None, b, 4)}


def test_columns_named_like_helpers_come_through(spark):
    text = " ".join(words(40, 23))
    rows = [(1, text, "p", 5, 6), (2, text, "q", 7, 8), (3, "other", "r", 9, 10), (3, "other", "r", 9, 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row_key string, bits int, row_copied int")
    assert sorted(map(tuple, drop_exact_duplicates(table).collect())) == [rows[0], rows[2]]
    cut = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, cut_places string")
    assert sorted(r.cut_places for r in drop_repeated_passages(cut).collect()) == ["p", "q", "r", "r"]
