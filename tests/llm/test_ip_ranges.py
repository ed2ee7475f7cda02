"""Which dotted numbers count as IP addresses; all of them are made up for the test."""

from tessera.llm import personal_data


def test_each_part_of_an_address_is_at_most_255(spark):
    texts = ["version 2024.1.2.3", "host 10.1200.0.1", "host 10.0.0.1000", "host 10.0.0.255", "host 010.000.0001.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == [*texts[:3], "host <ip>", "host <ip>"]
