"""The stages of the corpus pipeline on made-up texts."""

from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import packing


def test_packed_sequences_hold_the_tokens(spark):
    texts = {1: "one two three", 2: "  four\nfive ", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").collect()}
    tokenizer = Tokenizer.from_file(packing.standard_tokenizer())
    for doc, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert got[doc]["ids"] == ids and got[doc]["length"] == len(ids)


def test_all_stages_take_odd_rows(spark, tmp_path):
    plain = [" ".join(f"{w}{i * k % 97}" for k, w in enumerate(["river", "stone", "cloud", "light"] * 20)) for i in range(40)]
    texts = [*plain, plain[3], plain[3] + " end", None, "", " \n", "word " * 30000, "mail a.b@example.org " + plain[7][::-1]]
    rows = [(i, t, "en", None if i % 7 == 0 else "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 9 == 0)) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {"sequence_id", "offset", "ids"} <= set(packed[0].asDict())
    ends = {}
    for piece in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(ends.values()) <= packing.SIZE
