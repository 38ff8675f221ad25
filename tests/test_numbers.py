from pyspark.sql import functions as F

from sitescope.functions.numbers import parse_decimal


def test_only_plain_decimals_are_numbers(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("1.5",), ("NaN",)], "text string")
    assert [r[0] for r in rows.select(parse_decimal(F.col("text"), trim=False)).collect()] == [123.0, None, 1.5, None]
