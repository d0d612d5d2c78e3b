"""Column functions at the edges of their types."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from loanlens.functions import columns


def test_rounding_gives_null_for_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1e300,), (-1e30,), (12345.0,), (13.4999995,), (None,)], "x double")
    rounded = [r[0] for r in df.select(columns.round_half_up("x", 6, 10)).collect()]
    assert rounded == [None, None, None, Decimal("13.500000"), None]


def test_score_band_limits_are_inclusive(spark):
    scores = [299, 300, 600, 601, 720, 721, 850, 851, None]
    df = spark.createDataFrame([(s,) for s in scores], "score int").select(columns.score_band("score"))
    bands = [None, "subprime", "subprime", "near_prime", "prime", "prime_plus", "super_prime", None, None]
    assert [r[0] for r in df.collect()] == bands


def test_surrogate_key_joins_values_and_reads_null_as_empty(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), (None, None)], "x string, y int")
    keys = [r[0] for r in df.select(columns.surrogate_key("x", "y")).collect()]
    assert keys == [hashlib.md5(text).hexdigest() for text in (b"a|1", b"|2", b"|")]
