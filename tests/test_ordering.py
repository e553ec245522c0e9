"""Distributed numbering and ranking agree with Spark's window functions, ties and NULLs included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from worklens.operators import ordering


def _rows(spark):
    data = [("a", 3.0, 1), ("a", 1.0, 2), ("a", 1.0, 3), ("a", None, 4), ("b", 2.0, 5), ("b", 2.0, 6),
            (None, 5.0, 7), (None, 5.0, 8), ("b", None, 9), ("c", 0.5, 10)]
    return spark.createDataFrame(data, "p string, v double, id int").repartition(3)


def _as_dict(df, name):
    return {r.id: r[name] for r in df.collect()}


def test_rank_rows_match_window_functions(spark):
    df = _rows(spark)
    order = [F.col("v").asc_nulls_last()]
    for method, fn in (("rank", F.rank()), ("dense", F.dense_rank())):
        for part in ([], ["p"]):
            w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
            want = _as_dict(df.withColumn("r", fn.over(w)), "r")
            got = _as_dict(ordering.rank_rows(df, order, ["v"], "r", partition=part, method=method), "r")
            assert got == want, (method, part)


def test_row_numbers_are_a_permutation_in_order(spark):
    df = _rows(spark)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    for part in ([], ["p"]):
        w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
        want = _as_dict(df.withColumn("r", F.row_number().over(w)), "r")
        got = _as_dict(ordering.rank_rows(df, order, [], "r", partition=part, method="row"), "r")
        assert got == want
