"""Numbering rows without gaps over many partitions."""

from pyspark.sql import functions as F

from storyloom.operators.numbering import number_rows


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(0, 5000, 1, 7).withColumn("group", F.when(F.col("id") % 3 > 0, F.lit(1)).otherwise(F.pmod(F.xxhash64("id"), F.lit(50))))
    order = [F.desc_nulls_first("group"), F.asc("id")]
    numbered = number_rows(rows, order, "place", start=11)
    assert [r.place for r in numbered.orderBy(*order).collect()] == list(range(11, 5011))
    assert number_rows(rows.limit(0), order, "place").count() == 0
