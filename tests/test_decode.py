from __future__ import annotations

from pyspark.sql import functions as F

from tracefold.functions.decode import (
    capture_start, decimal_value, epoch_timestamp, hex_word, ipv4_value, is_syn, minute_bin, trim_ws,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


# The token lists below are made up for the test, broken spellings included.


def test_decimal_tokens(spark):
    vals = ["80", " 80 ", "80.0", "1e3", "-2.5", "", "abc", "NaN", "Infinity", "1e999", "0x10", "80d", None, "6\r"]
    assert one_col(spark, vals, decimal_value) == [
        80.0, 80.0, 80.0, 1000.0, -2.5, None, None, None, None, None, None, None, None, 6.0]


def test_hex_flag_words(spark):
    vals = ["0x0012", "0x00000012", "12", "0X12", "0xC2", "zz", "", "0x", "1234567890abcdef", None]
    assert one_col(spark, vals, hex_word) == [18, 18, 18, 18, 194, None, None, None, None, None]


def test_ipv4_values(spark):
    vals = ["0.0.0.0", "255.255.255.255", "1.2.3", "300.1.1.1", "::1", "10.0.0.2", " 10.0.0.2\r", "", None, "1.2.3.4.5"]
    assert one_col(spark, vals, ipv4_value) == [0, 4294967295, None, None, None, 167772162, 167772162, None, None, None]


def test_trim_keeps_inner_text(spark):
    assert one_col(spark, ["\t a b \r\n"], trim_ws) == ["a b"]


def test_syn_predicate(spark):
    words = ["0x0002", "0x0012", "0x0010", "zz"]
    got = one_col(spark, words, lambda c: is_syn(hex_word(c)))
    assert got == [True, False, False, None]


def test_times(spark):
    got = one_col(spark, ["1553558459.999999", " 60.5 ", "bad"], lambda c: minute_bin(c).cast("long"))
    assert got == [1553558400, 60, None]
    micros = one_col(spark, ["1553558400.209258"], lambda c: F.unix_micros(epoch_timestamp(c)))
    assert micros == [1553558400209258]
    starts = one_col(spark, ["201903191400_w000.txt", "20190319xx00.txt", "2019"], lambda c: capture_start(c).cast("long"))
    assert starts == [1552953600 + 14 * 3600, None, None]
