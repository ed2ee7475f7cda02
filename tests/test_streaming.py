"""Incremental ingest: two deliveries, a repeated run, every row once."""

import json

from tessera.streaming.activity_stream import ingest_available


def _deliver(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_stream_appends_each_file_once(spark, tmp_path):
    src, out, ck = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck")
    day = 1541105830796
    _deliver(src / "2018" / "11", "a.json", [{"ts": day + i, "page": "NextSong", "userId": "1"} for i in range(3)])
    assert ingest_available(spark, str(src), out, ck) == 3
    assert ingest_available(spark, str(src), out, ck) == 3          # nothing new: no duplicates
    _deliver(src / "2018" / "12", "b.json", [{"TS": str(day + 30 * 86_400_000), "page": "Home"}])
    assert ingest_available(spark, str(src), out, ck) == 4
    months = sorted(r.month for r in spark.read.parquet(out).select("month").distinct().collect())
    assert months == [11, 12]
