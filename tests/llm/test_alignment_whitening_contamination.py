"""Token alignment, whitening and benchmark search against brute force.

All texts, vectors and benchmark items are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import alignment, contamination, whitening
from tessera.llm.tokens import ByteEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def brute_groups(text):
    """Groups of ids between offsets where tokens of both tokenizers end; None if one of them changes the text."""
    encoder, model = ByteEncoder.of(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    if not text:
        return None
    a, b = encoder.encode_plain(" " + text), model.encode(text)
    bytes_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(bytes_b) != (" " + text).encode():
        return None
    ends = np.cumsum([len(encoder.bytes[i]) for i in a]), np.cumsum([len(x) for x in bytes_b])
    cuts = np.intersect1d(*ends)
    parts = [[p.tolist() for p in np.split(ids, np.searchsorted(e, cuts, "right")[:-1])] for ids, e in zip((a, b), ends)]
    return list(zip(*parts))


def test_alignment_matches_brute_force(spark):
    r = random.Random(3)
    letters = "ab'sé  \n\t\r1ñ.;!?—漢😀 　"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(1, 40))) for _ in range(300)]
    texts += ["a<s>b </s> <|endoftext|>", "x▁y", None, "", " ", "Der  Hund\n\n lief.", "the cat. " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    expected = {i: brute_groups(t) for i, t in enumerate(texts)}
    counts = collections.Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups or [])
    best = collections.defaultdict(int)
    for (a, b), n in counts.items():
        best[b] = max(best[b], n)
    got = {r["doc_id"]: r for r in alignment.align_documents(docs, *PATHS).collect()}
    assert set(got) == set(expected)
    assert expected[301] is None  # the model reads this character as a space
    for i, groups in expected.items():
        links = [(a[-1], b[-1]) for a, b in groups or []]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        assert got[i]["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert [got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_grouped")] == [
            sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), len(links),
            sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            sum(len(a) * len(b) for a, b in groups or [])]
    assert alignment.align_documents(docs.limit(0), *PATHS).count() == 0


def test_sparse_products_match_dense_ones():
    r = np.random.default_rng(2)
    a, b = r.integers(0, 2, (9, 6)), r.integers(0, 2, (6, 7))

    def sparse(m):
        return alignment.SparseRows(np.r_[0, np.cumsum(m.sum(1))], np.nonzero(m)[1], m.shape[1])
    full = np.zeros((9, 7), int)
    row, column, value = sparse(a).times(sparse(b))
    full[row, column] = value
    assert (full == a @ b).all()
    found = alignment.link(np.array([2, 3, 1]), np.array([1, 1, 4]))
    assert list(zip(*found.ending)) == [(0, 1), (2, 2)]
    assert list(zip(*found.overlapping)) == [(0, 0, 1), (0, 1, 1), (1, 2, 3), (2, 2, 1)]


def test_bit_planes_give_exact_products():
    r = np.random.default_rng(1)
    for x in (r.integers(-300, 300, (1000, 7)), r.integers(-2**62, 2**62, (70, 3)), np.zeros((1, 2), int)):
        whole = x.astype(object)
        sums, products = whitening.scatter(x)
        assert (products == whole.T @ whole).all() and (sums == whole.sum(0)).all()


def test_whitened_vectors_have_identity_covariance(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(400, 6)) @ r.normal(size=(6, 6)) + 3
    held = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [(900, vectors[5].tolist(), 0)] * 3
    odd = [(901, None, 0), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (903, [float("nan")] * 6, 0), (904, [float("-inf")] * 6, 0)]
    df = spark.createDataFrame(held + odd, "vec_id long, embedding array<double>, n int")
    got = collections.defaultdict(dict)
    for row in whitening.whiten(df).where("vec_id < 900").collect():
        got[row["vec_id"]][row["component"]] = row
    x = np.floor(256 * vectors).astype(int)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.array([[got[i][c]["whitened"] for c in (1, 2, 3, 4)] for i in range(n)])
    expected = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-8)
    assert [int(got[i][1]["deviation"]) for i in range(n)] == ((n * x - sums)**2).sum(1).tolist()
    assert np.isclose(got[0][1]["explained"], values[-1] / values.sum()) and got[0][1]["n"] == n
    assert got[0][1]["identity_error"] < 1e-8
    assert whitening.whiten(df).where("vec_id = 900").count() == 12
    assert whitening.whiten(df).where("vec_id > 900").count() == 0


def test_whitening_of_odd_tables(spark):
    rows = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], rows)).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0])], rows)).collect()
    assert [(r["component"], r["whitened"], r["explained"]) for r in alone] == [(1, 0.0, 0.0), (2, 0.0, 0.0)]
    ragged = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], rows)).collect()
    assert {r["n"] for r in ragged} == {2} and len(ragged) == 6


def brute_words(text):
    return re.findall(contamination.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts_and_items():
    r = random.Random(8)
    items = [" ".join(r.choice("abcdefgh") for _ in range(r.choice([3, 6, 14]))) for _ in range(30)]
    items += [None, "", "?!", "É é Ça", items[0], "lone"]
    texts = [" ".join(r.choice("abcdefghij") for _ in range(r.randrange(300))) for _ in range(120)]
    texts += [None, "", "...", f"x {items[5].upper()}, y", "é é ça", "É é ça", items[2] + " " + items[2], "a " * 20000 + items[3]]
    return texts, items


def test_contamination_matches_brute_force(spark, texts_and_items):
    texts, items = texts_and_items
    docs = [(i, t, "a") for i, t in enumerate(texts)] + [(3, texts[4], "b"), (None, items[1], "c"), (None, "z", "c")]
    got = contamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string, phrase string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), window=5).collect()
    runs = collections.defaultdict(set)
    for i, item in enumerate(items):
        w = brute_words(item)
        for s in range(max(1, len(w) - 4) if w else 0):
            runs[tuple(w[s:s + 5])].add(str(i))
    expected = []
    for doc, text, _ in docs:
        w, hit, ids = brute_words(text), set(), set()
        for s in range(len(w)):
            for size in range(1, 6):
                if (run := tuple(w[s:s + size])) in runs and len(run) == size:
                    hit.update(range(s, s + size))
                    ids |= runs[run]
        expected.append((doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert sum(e[-1] for e in expected) > 20


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert contamination.contaminated(docs, items.limit(0)).first()["n_hit"] == 0


def test_words_near_each_other_match_brute_force(spark, texts_and_items):
    texts, items = texts_and_items
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "j a b"), (2, "c c i"), (3, "lone"), (4, "é ça")], "item_id long, text string")
    got = {(r["doc_id"], r["phrase"]) for r in contamination.nearby(docs, asked, reach=4).select("doc_id", "phrase").collect()}
    expected = set()
    for i, text in enumerate(texts):
        w = brute_words(text)
        for phrase in ("j a b", "c c i", "lone", "é ça"):
            if any(set(phrase.split()) <= set(w[s:s + 4]) for s in range(len(w))):
                expected.add((i, phrase))
    assert got == expected and len(got) > 20
