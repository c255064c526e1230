"""The document jobs as they are run over a folder of tables, against plain definitions of each column."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from motorshed.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sentence(seed, n=30):
    """Made-up words."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=5)) for _ in range(n))


def write(spark, folder, documents, labels=(), benchmark=()):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    # Made-up addresses and numbers.
    odd = [
        (900, None), (901, ""), (902, "Mail A.b@c.de, 10.0.0.1 or 300.1.1.1; é 4111 1111 1111 1111, 4111 1111 1111 1112"), (903, "+49 (30) 123-4567 x@y.z.org +1 2"),
        (904, sentence(1)), (904, sentence(1)),
    ]
    return [(i, sentence(i) if i % 2 else sentence(i).replace("a", "$$")) for i in range(120)] + odd


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    items = [("b", sentence(1)), ("a10", sentence(1, 12)), ("a9", sentence(3, 4)), (None, None)]
    labels = [(i, i % 2, 1 - i % 2) for i in range(120)] + [(None, 1, 1), (900, None, None)]
    return write(spark, tmp_path_factory.mktemp("tables"), rows, labels, items)


def test_contamination_report(spark, folder):
    found = {r.doc_id: r for r in queries.contamination_report(spark, folder).collect()}
    listed = {1: (30, 2, "a10,b"), 3: (4, 1, "a9"), 5: (0, 0, ""), 900: (0, 0, ""), 904: (30, 2, "a10,b")}
    assert {i: (found[i].n_hit, found[i].n_items, found[i].items_sha256) for i in listed} == {i: (n, k, sha(names)) for i, (n, k, names) in listed.items()}
    assert all(r.contaminated == (r.n_hit > 0) for r in found.values())


def plain_private_data(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    luhn = lambda x: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(x))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (form, right)) in enumerate(kinds.items()) for m in re.finditer(form, text or "") if right(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_private_data(spark, folder, rows):
    found = {r.doc_id: r for r in queries.private_data(spark, folder).collect()}
    for i, text in rows:
        spans = plain_private_data(text)
        counts = Counter(kind for kind, _, _ in spans)
        assert (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert found[i].base_sha256 == sha(",".join(listed)) and set(listed) <= set(found[i].spans.split(",")) | {""}
    assert found[902].n_email == found[902].n_ip == found[902].n_card == found[903].n_phone == 1


@pytest.mark.parametrize(("job", "column", "folds", "fold", "threshold"), [(queries.quality_scores, 1, 3, 1, 0.5), (queries.toxicity_scores, 2, 4, 2, 0.3)])
def test_classifiers_never_see_held_out_labels(spark, folder, rows, tmp_path, job, column, folds, fold, threshold):
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    held_out = {i for i, _ in rows if crc32(str(i).encode()) % folds == fold}
    assert {i for i, r in found.items() if r.held_out} == held_out and len(found) == len(dict(rows))
    assert all(r.predicted == (r.score >= threshold) and 0 <= r.score <= 1 for r in found.values())
    wrong = [(i, *((i + (i in held_out)) % 2 if c == 1 else (i + 1 + (i in held_out)) % 2 for c in (1, 2))) for i in range(120)]
    again = {r.doc_id: r.score for r in job(spark, write(spark, tmp_path, rows, wrong)).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()})


def test_language_model_scores(spark, folder, rows):
    found = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    held_out = lambda i: crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        own = tokens(text)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (held_out(i), len(own), sum(t in counts for t in own), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))


def test_token_digests(spark, folder, rows):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    found = {r.doc_id: r for r in queries.token_digests(spark, folder).collect()}
    for i, text in rows:
        ids = expected.encode(text or "", add_special_tokens=False).ids
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(expected.decode(ids, skip_special_tokens=False)))


def test_corpus_keeps_one_clean_document_of_each_kind(spark, rows, tmp_path):
    near = sentence(7).split()
    copies = [(200, sentence(5)), (201, sentence(5).replace(" ", "\n")), (202, " ".join([*near[:-1], "other"]))]
    labels = [(i, i % 2, 0) for i in range(120)]
    left = corpus_pipeline.run(spark, write(spark, tmp_path, rows[:120] + copies, labels, [("b", sentence(9, 12))])).collect()
    assert sorted(r.doc_id for r in left) == [i for i in range(1, 120, 2) if i != 9]
    # The vocabulary marks the ends of words and parts tokens by spaces.
    plain = lambda text: re.sub(r"\s|</w>", "", text)
    assert all(r.n_tokens == len(r.ids) > 0 and plain(r.decoded) == plain(dict(rows)[r.doc_id]) for r in left)
