"""The extension surface: SQL scalar and table functions, string aggregate,
pandas and row UDFs."""

from tessera.functions import udfs


def test_sql_scalar_and_table_functions(spark):
    udfs.sql_function(spark, "get_hour_t", "ms BIGINT", "INT", "hour(timestamp_millis(ms))")
    assert spark.sql("SELECT get_hour_t(7200000L + 5) AS h").first().h == 2
    spark.range(10).selectExpr("id AS inventory_id", "id % 3 AS film_id", "id % 2 AS store_id") \
        .createOrReplaceTempView("copies_t")
    udfs.table_function(spark, "copies_of_t", "p_film BIGINT, p_store BIGINT", "inventory_id BIGINT",
                        "SELECT inventory_id FROM copies_t WHERE film_id = p_film AND store_id = p_store")
    assert [r.inventory_id for r in spark.sql("SELECT * FROM copies_of_t(1, 0) ORDER BY 1").collect()] == [4]


def test_group_concat_skips_nulls(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("a", "b"), ("c", None)], "k string, v string")
    got = {r.k: r.g for r in df.groupBy("k").agg(udfs.group_concat("v").alias("g")).collect()}
    assert got == {"a": "b, x", "c": None}


def test_python_udfs(spark):
    double = udfs.vectorized(lambda s: s * 2, "long")
    upper = udfs.row_udf(lambda s: None if s is None else s.upper(), "string")
    df = spark.createDataFrame([(1, "a"), (2, None)], "n long, s string")
    rows = df.select(double("n").alias("d"), upper("s").alias("u")).orderBy("d").collect()
    assert [(r.d, r.u) for r in rows] == [(2, "A"), (4, None)]
