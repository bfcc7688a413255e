"""Positions and running totals must not depend on how many buckets the rows are sorted in."""

from pyspark.sql import functions as F

from quarry.operators.ordering import row_positions, running_totals
from quarry.plans.ico import read_semicolon_csv, write_semicolon_csv
from quarry.plans.retail import split_stock


def test_bucket_count_does_not_change_results(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 50 != 0, F.col("id") % 97).alias("v"), "id").withColumn("x", F.lit(2))
    want = None
    for buckets in (None, 1, 3, 300):
        totals = running_totals(rows, "v", ["x"], ["id"], buckets=buckets)
        got = sorted((r.id, r.x_cum, r.pos) for r in row_positions(totals, "v", ["id"], buckets=buckets).collect())
        want = want or got
        assert got == want and sorted(r[2] for r in got) == list(range(3000))


def test_every_stock_row_is_counted_or_set_aside(spark):
    texts = ["7", " 8 ", None, "-3", "1.0", "9" * 30]
    stock = spark.createDataFrame([*enumerate(texts)], "product_id long, quantity string").withColumn("counted_at", F.current_timestamp())
    good, bad = split_stock(stock)
    assert sorted(r.quantity for r in good.collect()) == [7, 8]
    assert {r.product_id: r.raw_quantity for r in bad.collect()} == {i: texts[i] for i in (2, 3, 4, 5)}


def test_semicolon_text_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, " AB "), (2, 'say "x"; y'), (3, "two\nlines"), (4, None), (5, "back\\slash")]
    table = spark.createDataFrame(rows, "n long, t string")
    write_semicolon_csv(table, str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_semicolon_csv(spark, str(tmp_path / "t"), table.schema).collect()) == rows
