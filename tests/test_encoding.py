"""Decoding of packed values, sentinels, NaN and time units."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.encoding import decode_time, decode_values, encode_time


def test_mask_and_scale(spark):
    df = spark.createDataFrame([(0,), (4,), (-9999,), (None,)], "raw short")
    out = df.select(decode_values(F.col("raw"), scale_factor=0.25, add_offset=100,
                                  fill_value=-9999).alias("v")).collect()
    assert [r["v"] for r in out] == [100.0, 101.0, None, None]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),)], "x double")
    out = df.select(decode_values(F.col("x"), out_dtype="float64").alias("v")).collect()
    assert [r["v"] for r in out] == [1.5, None]


def test_times_decode_and_durations_stay_numbers(spark):
    df = spark.createDataFrame([(0, 1), (36, 30)], "t long, age int")
    out = df.select(decode_time(F.col("t"), "hours since 2024-01-01").alias("t"),
                    F.col("age")).collect()
    assert [r["t"] for r in out] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 12)]
    assert [r["age"] for r in out] == [1, 30]
    back = spark.createDataFrame(out).select(
        encode_time(F.col("t"), "hours since 2024-01-01").alias("h")).collect()
    assert [r["h"] for r in back] == [0, 36]
