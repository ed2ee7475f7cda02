"""The rule-based part-of-speech annotator on made-up sentences."""

from pyspark.sql import functions as F

from tessera.plans import tagging


def test_tags_by_word_list_and_shape(spark):
    posts = spark.createDataFrame(
        [(1, "Yesterday Anna met the Smiths in Paris, and they walked 3 miles quickly. Then Bob left!")],
        "doc_id long, text string")
    pos = tagging.annotate_tokens(posts).first().pos
    got = [(p.result, p.metadata["word"]) for p in pos]
    assert got == [("NN", "Yesterday"), ("NNP", "Anna"), ("NN", "met"), ("DT", "the"),
                   ("NNPS", "Smiths"), ("IN", "in"), ("NNP", "Paris"), ("CC", "and"),
                   ("PRP", "they"), ("VBD", "walked"), ("CD", "3"), ("NNS", "miles"),
                   ("RB", "quickly"), ("RB", "Then"), ("NNP", "Bob"), ("NN", "left")]
    assert len(pos) == 16


def test_proper_noun_counts_match_annotations(spark):
    posts = spark.createDataFrame([("Ann saw Ann. Ann",), ("we met Ann and Bo",), ("",), (None,)], "text string")
    counts = {r.word: r["count"] for r in tagging.proper_noun_counts(posts).collect()}
    assert counts == {"Ann": 2, "Bo": 1}        # a sentence-initial 'Ann' is not counted
    via = (tagging.annotate_tokens(posts).select(F.explode("pos").alias("t"))
           .where(F.col("t.result").isin("NNP", "NNPS"))
           .groupBy(F.col("t.metadata")["word"].alias("w")).count())
    assert {r.w: r["count"] for r in via.collect()} == counts


def test_proper_nouns_by_language(spark, tmp_path):
    posts = spark.createDataFrame([
        ("en", "Today Ann met Die Hard fans"), ("de", "Gestern traf Anna den Hund und Die Zeitung in Berlin"),
        ("fr", "Hier Marie est allée vers l'Europe Avec Luc"), ("es", "Ayer vino Carmen Con Pablo"),
        (None, "then Und Avec Zoe"), ("xx", "then Con Zoe")], "lang string, text string")
    posts.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r.word: r["count"] for r in tagging.run_proper_noun_counts(spark, str(tmp_path)).collect()}
    assert counts == {"Ann": 1, "Die": 1, "Hard": 1, "Anna": 1, "Berlin": 1, "Marie": 1, "Europe": 1, "Luc": 1,
                      "Carmen": 1, "Pablo": 1, "Zoe": 2}


def test_posts_are_tagged_by_their_own_language(spark, tmp_path):
    text = "Gestern sah sie die Stadt und den Fluss"
    posts = spark.createDataFrame([(1, "de", "a", text), (2, "en", "a", text)], "doc_id long, lang string, source string, text string")
    posts.write.parquet(f"{tmp_path}/documents.parquet")
    tags = {r["doc_id"]: {t["metadata"]["word"]: t["result"] for t in r["pos"]}
            for r in tagging.run_annotate_tokens(spark, str(tmp_path)).collect()}
    assert [tags[1][w] for w in ("sie", "die", "und", "den", "Stadt")] == ["PRP", "DT", "CC", "DT", "NN"]
    assert tags[2]["und"] == "NN" and tags[2]["Stadt"] == "NNP"
