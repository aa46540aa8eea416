"""Column expressions: phone display, plain decimals, digit-only integers, LIKE terms, ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from hearth.functions.ids import sequential_ids
from hearth.functions.text import digits_int, like_term, plain_decimal


def test_plain_decimal_and_digits(spark):
    values = [" 450000 ", "450000.00", "1,250,000", "$900", "0", "", None, "12.345", "-5", "1e5", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(plain_decimal(F.col("v")), digits_int(F.col("v"))).collect()]
    assert got == [
        (Decimal("450000.00"), 450000), (Decimal("450000.00"), None), (None, None), (None, None),
        (Decimal("0.00"), 0), (None, None), (None, None), (Decimal("12.35"), None), (Decimal("-5.00"), None),
        (None, None), (Decimal("0.50"), None),
    ]


def test_like_term_keeps_wildcards_and_escapes_backslash(spark):
    df = spark.createDataFrame([("Ab_c",), ("a\\b",), ("xyz",)], "v string")
    assert [r[0] for r in df.filter(F.col("v").like(like_term("b_c"))).collect()] == ["Ab_c"]
    assert [r[0] for r in df.filter(F.col("v").like(like_term("a\\b"))).collect()] == ["a\\b"]


def test_sequential_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = sequential_ids(df, [F.col("k").desc()], 100, "n").collect()
    pairs = sorted((r["n"], r["k"]) for r in out)
    assert [n for n, _ in pairs] == list(range(101, 5101))
    assert [k for _, k in pairs] == sorted((k for _, k in pairs), reverse=True)
