"""General readers, writers and normal-form operators on small made-up rows."""

import json
from tessera.operators.tables import conform_schema, reset_tables
from tessera.sources.tables import read_table


def test_conform_schema_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "", "x", "1.5"), ("bad", "3", "y", None)],
                               "ID string, qty string, name string, price string")
    got = conform_schema(df, "id int, qty int, name string, price double, source string",
                         {"source": "feed"}).collect()
    assert [tuple(r) for r in got] == [(7, None, "x", 1.5, "feed"), (None, 3, "y", None, "feed")]


def test_reset_tables_leaves_empty_typed_tables(spark, tmp_path):
    t = reset_tables(spark, str(tmp_path), {"users": "user_id int, level string"})
    assert t["users"].count() == 0 and t["users"].dtypes == [("user_id", "int"), ("level", "string")]
