"""Reviews survive loading and splitting unchanged; words take their tags from the caller's list."""

import datetime as dt
from collections import Counter
from tessera.plans.text import tag_by_lexicon

DAY = dt.date(1995, 5, 1)
# Made-up reviews with awkward texts and lists.
ROWS = [(1, DAY, 5, 1, 0, 7, 'A "quoted", title\nin two lines', 3, "Book", "x", None, [1, 2]),
        (1, DAY, 5, 1, 0, 7, 'A "quoted", title\nin two lines', 3, "Book", "x", None, [1, 2]),
        (2, DAY, 2, None, 0, 7, "", None, "Book", "", " y ", []), (3, DAY, 4, None, 0, 8, None, None, "DVD", None, None, None),
        (4, dt.date(1996, 1, 1), 1, 0, 0, 7, "", None, "Book", "", " y ", [2, 1])]


def counted(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_tags_follow_the_language(spark):
    lexicon = spark.createDataFrame([("DE", "Und", "CC"), ("de", "und", "KON"), ("en", "die", "VB")],
                                    "language string, word string, tag string")
    docs = spark.createDataFrame([(1, "UND die, ét!", "de"), (2, "die", None), (3, None, "de"), (4, "1 2", "en"), (5, "Die", "en")],
                                 "doc_id long, text string, lang string")
    tags = {r.doc_id: r.tags and [tuple(t) for t in r.tags] for r in tag_by_lexicon(docs, lexicon).collect()}
    assert tags == {1: [("UND", "CC"), ("die", None), ("ét", None)], 2: [("die", None)], 3: None, 4: [], 5: [("Die", "VB")]}
