"""The corpus operators against brute force, round trips and small odd rows.

All texts, numbers, keys and addresses below are made up for the tests.
"""

import base64
import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (archives, line_quality, mixing, near_copies, packing, personal_data, secrets,
                         top_vectors, toxicity)
from tessera.llm.linking import components

DOCS = "doc_id long, text string, lang string, source string, size int"


def words(seed, n, vocabulary=5000):
    r = random.Random(str(seed))
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, sources=None):
    """Rows with a column (size) whose name an operator also uses."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, 7) for i, (t, s) in enumerate(zip(texts, sources))], DOCS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_components_match_union_find(spark):
    r = random.Random(3)
    links = {tuple(sorted(r.sample(range(300), 2), reverse=True)) for _ in range(180)} | {(i + 1, i) for i in range(400, 460)}
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for high, low in links:
        a, b = sorted((root(high), root(low)))
        parent[b] = a
    found = components(spark.createDataFrame([(0, h, l) for h, l in links], "graph int, high long, low long"))
    assert {(n, c) for _, n, c in rows(found)} == {(x, root(x)) for x in list(parent)}


def test_mixing_meets_targets(spark):
    texts = [" ".join(words(i, 5 + i % 40)) for i in range(600)] + [None, "", "one"]
    names = ["b", "a", None]
    mixed = mixing.mix_sources(documents(spark, texts, [names[i % 3] for i in range(603)]))
    got = [r.asDict() for r in mixed.collect()]
    by = collections.defaultdict(list)
    for r in got:
        by[r["source"]].append(r)
    total = sum(r["size"] for r in got)
    assert len(got) == 603 and sum(v[0]["target"] for v in by.values()) == pytest.approx(1.5 * total)
    # a weighs 3 and reaches its limit; b (1) and the null source (2) share what is left.
    assert by["a"][0]["target"] == 2 * by["a"][0]["source_size"]
    for source in by.values():
        assert sum(r["taken"] for r in source) == pytest.approx(source[0]["target"], rel=0.05)
        assert all(r["taken"] <= 2 * r["size"] for r in source)
    assert sorted(map(str, got)) == sorted(str(r.asDict()) for r in mixed.collect())


def test_personal_data_spans_and_masks(spark):
    texts = ["é mail a.b@c.org, x@y", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (202) 555-0143!", "konto GB82 WEST 1234 5698 7654 32.", None, "", "a@b.cc_d@e.ff" * 300]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]]
             for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[0] == [("email", 7, 16)]
    assert found[1] == [("ip", 3, 13)]
    assert found[2] == [("card", 5, 24)]
    assert found[3] == [("phone", 5, 22)]
    assert ("iban", 6, 33) in found[4]
    assert found[5] == found[6] == []
    assert len(found[7]) >= 300 and found[7][-1][2] == len(texts[7])
    masked = dict((r["doc_id"], r["text"]) for r in personal_data.mask_personal_data(documents(spark, texts)).collect())
    assert masked[0] == "é mail <email>, x@y" and masked[5] is None and masked[3] == "call <phone>!"


def test_secret_forest_drops_false_findings(spark):
    r = random.Random(5)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'word token = "{key()}" end' if i % 2 else f"order number {r.randrange(10**15, 10**16)} thanks" for i in range(80)]
    docs = documents(spark, [*texts, None, "", "short"])
    found = secrets.secret_candidates(docs, secrets.learn_language(docs))
    forest = secrets.fit(found.withColumn("label", F.col("doc_id").cast("int") % 2).where("doc_id < 50"))
    kept = secrets.confirmed_secrets(found, forest).collect()
    assert {r["doc_id"] for r in kept} == set(range(1, 80, 2))
    assert all(texts[r["doc_id"]][r["start"] - 1] == '"' and r["length"] == 40 for r in kept)
    assert secrets.fit(found.withColumn("label", F.lit(1))) is None


def test_language_is_counted_in_the_texts(spark):
    docs = documents(spark, ["Abab abab, zz", None, "", "abab1ccdd abababababababababab 0123456789012345"])
    language = secrets.learn_language(docs, words=1)
    assert language.words == ("abab",)
    pairs = {p: round((math.exp(x) - secrets.UNSEEN) * 32) for p, x in language.pairs.items()}
    assert pairs == {"ab": 16, "ba": 12, "zz": 1, "cc": 1, "cd": 1, "dd": 1}
    rows_ = {r["value"]: r for r in secrets.secret_candidates(docs, language).collect()}
    like, unlike = rows_["abababababababababab"], rows_["0123456789012345"]
    assert like["coverage"] == 1 and unlike["coverage"] == 0
    assert like["transitions"] == pytest.approx((10 * language.pairs["ab"] + 9 * language.pairs["ba"]) / 19)
    assert unlike["transitions"] == pytest.approx(math.log(secrets.UNSEEN))
    empty = secrets.learn_language(docs.limit(0))
    assert empty == secrets.Language((), {}) and secrets.secret_candidates(docs, empty).count() == 2


def test_lines_decide_quality(spark):
    good = [". ".join(" ".join(words((i, k), 12)) for k in range(3)) + ".\n" + " ".join(words(i, 30)) + "." for i in range(40)]
    bad = ["\n".join(" ".join(w.upper() + "!!" for w in words((i, k), 20)) for k in range(4)) for i in range(20)]
    field = line_quality.fit(good[:30] + bad[:15], np.array([1] * 30 + [0] * 15))
    judged = {r["doc_id"]: r for r in line_quality.line_quality(
        documents(spark, good[30:] + bad[15:] + [None, "", "a b c " * 40]), field).collect()}
    assert [judged[i]["kept"] for i in range(18)] == [True] * 10 + [False] * 8
    assert judged[17]["n_words"] == judged[17]["n_repeat_words"] == 120
    assert (judged[15]["n_words"], judged[15]["kept"]) == (0, False)


def test_viterbi_finds_the_best_marks():
    r = np.random.default_rng(1)
    field = line_quality.LineField(r.normal(size=(13, 2)), r.normal(size=(2, 2)))
    lines = r.integers(0, 2, (7, 13)).astype(float)
    points = lines @ field.features

    def score(marks):
        return sum(points[i, m] for i, m in enumerate(marks)) + sum(field.moves[a, b] for a, b in zip(marks, marks[1:]))
    best = max((tuple(n >> i & 1 for i in range(7)) for n in range(128)), key=score)
    assert tuple(field.decode(lines).astype(int)) == best


def test_packing_places_every_token(spark):
    packing_input = documents(spark, [" ".join(words(i, 3 + 37 * i % 1500)) for i in range(60)] + [None, "", "  two  spaces\n "])
    got = packing.pack_documents(packing_input, packing.standard_tokenizer(), size=256, with_ids=True).collect()
    by, docs = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
        docs[r["doc_id"]].append((r["start"], r["ids"]))
    for held in by.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by) <= math.ceil(sum(r["length"] for r in got) / 256) + 2
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.standard_tokenizer())
    for r in packing_input.collect():
        ids = [i for _, part in sorted(docs[r["doc_id"]]) for i in part]
        assert ids == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]


def test_packing_plan_uses_each_length_as_often_as_there():
    r = random.Random(2)
    counts = collections.Counter(r.randint(1, 64) for _ in range(5000))
    plan = packing.packing_plan(counts, 64)
    used = collections.Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 64
        for length in lengths:
            used[length] += times
    assert used == counts and len(plan) <= 4 * 64


def brute_components(texts, n, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    owner = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and owner[i] != owner[j]:
                old, new = max(owner[i], owner[j]), min(owner[i], owner[j])
                owner = [new if o == old else o for o in owner]
    return owner


def test_near_copies_match_brute_force(spark):
    r = random.Random(8)
    base, texts = words("base", 150), [None, "", "lone", "Lone", "a b", "A  b"]
    for _ in range(120):  # one large family around the limit of 80 %
        copy = list(base)
        for _ in range(r.randrange(14)):
            copy[r.randrange(len(copy))] = f"x{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(i, 60)) for i in range(40)] + [" ".join(words(3, 60))] * 5
    got = {r["doc_id"]: r for r in near_copies.near_copies(documents(spark, texts), shingle=2).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == brute_components(texts, 2, 80)
    assert got[0]["n_shingles"] == 0 and got[0]["kept"] and got[2]["n_shingles"] == 1
    left = near_copies.drop_near_copies(documents(spark, texts), shingle=2)
    assert left.columns == ["doc_id", "text", "lang", "source", "size"]
    assert left.count() == len(set(brute_components(texts, 2, 80)))


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>\r\n\r\nWARC/1.1\r\n</p>", "same é", "same é", None, "", "same é", "x" * 100_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.test/{i} b", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    got = {r["page_id"]: r for r in archives.archive_pages(pages, f"{tmp_path}/one").collect()}
    assert [got[i]["refers_to"] for i in range(7)] == [None, 5, 5, 4, None, None, None]
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i]["payload_bytes"] == len(data)
    kept = {r["page_id"]: bytes(r["payload"]) for r in archives.read_archives(spark, f"{tmp_path}/one").collect()}
    assert kept[0] == html[0].encode() and kept[1] == b"" and kept[5] == html[5].encode()


def test_top_vectors_match_brute_force(spark):
    r = np.random.default_rng(4)
    data = [(i, [float(x) for x in r.normal(0, .2, 8)]) for i in range(400)]
    data += [(400, None), (401, [float("nan")] * 8), (402, data[0][1]), (403, data[0][1]), (404, [None] * 8)]
    vectors = top_vectors.whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    got = rows(top_vectors.top_vectors(vectors.where("vec_id % 50 = 0"), vectors))
    whole = {i: np.floor(256 * np.array(v)) for i, v in data if i not in (400, 401, 404)}
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(got) == expected


def test_toxicity_by_frequent_word_beginnings():
    # Made-up texts: all hold both beginnings somewhere, only the rate tells the labels apart.
    def text(i, toxic):
        common, rare = ("grum", "flan") if toxic else ("flan", "grum")
        filler = words(i, 100 + 40 * (i % 9))
        return " ".join([*filler, rare, *[f"{common}{w}" for w in filler[::20]]])
    labels = np.array([int(i % 5 == 0) for i in range(400)])
    texts = [text(i, y) for i, y in enumerate(labels)]
    model = toxicity.fit(texts[:300], labels[:300])
    assert [int(model.score(t) >= 0.5) for t in texts[300:]] == labels[300:].tolist()


def test_toxicity_by_the_ends_of_long_words():
    # Made-up texts: the labels differ only in letters far from the beginning of a word.
    texts = [" ".join([*words(i, 60), "counterrevolution" + ("grumblik" if i % 4 == 0 else "flanders")]) for i in range(400)]
    labels = np.array([int(i % 4 == 0) for i in range(400)])
    model = toxicity.fit(texts[:300], labels[:300])
    assert [int(model.score(t) >= 0.5) for t in texts[300:]] == labels[300:].tolist()


def test_toxicity_on_held_out_texts(spark):
    insults = ["grumblik", "snorvex", "plonkard"]
    texts = [" ".join(words(i, 40) + ([insults[i % 3]] * 2 if i % 4 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = documents(spark, texts + [None, ""])
    model = toxicity.learn(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(model, F.col("text"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and scores[400] == scores[401]
    assert toxicity.fit([], np.array([])).score("x") == 0.5
