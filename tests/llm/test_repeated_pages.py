"""Archives of made-up pages whose ids repeat."""

from tessera.llm import archives


def test_a_repeated_id_keeps_its_other_payload(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "v", "same"), (1, "u", "different")],
                                  "page_id long, url string, html string")
    archives.archive_pages(pages, f"{tmp_path}/pages").collect()
    kept = [(r["page_id"], r["refers_to"], bytes(r["payload"])) for r in archives.read_archives(spark, f"{tmp_path}/pages").collect()]
    assert sorted(kept, key=str) == [(1, 2, b""), (1, None, b"different"), (2, None, b"same")]
