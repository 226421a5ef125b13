import datetime as dt

from pyspark.sql import functions as F

from tiltwatch.functions.parsing import event_day, event_time, is_whole_number, whole_number


def test_whole_numbers(spark):
    vals = ["1066", "01066", " 12 ", "-3", "+4", "x", "2.0", "", None, "N/A", "99999999999999999999", "\x0112", "\t7\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r["v"]: (r["n"], r["ok"]) for r in df.select("v", whole_number("v").alias("n"), is_whole_number("v").alias("ok")).collect()}
    assert got["1066"] == (1066, True)
    assert got["01066"] == (1066, True)
    assert got[" 12 "] == (12, True)
    assert got["-3"] == (-3, True)
    assert got["+4"] == (4, True)
    assert got["\t7\n"] == (7, True)
    for bad in ["x", "2.0", "", "N/A", "\x0112"]:
        assert got[bad] == (None, False)
    assert got[None] == (None, False)
    # Too large for a bigint: still a whole number, but it matches no key.
    assert got["99999999999999999999"] == (None, True)


def test_event_time_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        vals = [
            "2017-01-02 10:00:00.123",
            "2017-01-02 10:00:00",
            "2017-01-02 10:00:00.123456",
            "2017-02-30 10:00:00",
            "2017-01-02 24:00:00",
            "2017-01-02T10:00:00",
            "2017/01/02 10:00:00",
            " 2017-01-02 10:00:00",
            "2017-01-02 10:00:00.1234567",
            "NaN",
            "",
            None,
        ]
        df = spark.createDataFrame([(v,) for v in vals], "t string")
        ts = event_time("t")
        rows = df.select("t", F.unix_micros(ts).alias("us"), event_day("t", ts).alias("d")).collect()
        got = {r["t"]: (r["us"], r["d"]) for r in rows}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1483351200 * 1_000_000  # 2017-01-02 10:00:00 UTC
    assert got["2017-01-02 10:00:00.123"] == (base + 123_000, dt.date(2017, 1, 2))
    assert got["2017-01-02 10:00:00"] == (base, dt.date(2017, 1, 2))
    assert got["2017-01-02 10:00:00.123456"] == (base + 123_456, dt.date(2017, 1, 2))
    for bad in vals[3:]:
        assert got[bad] == (None, None), bad


def test_time_followed_by_a_line_feed_is_no_time(spark):
    df = spark.createDataFrame([("2017-01-02 10:00:00\n",)], "t string")
    assert df.select(event_time("t").alias("ts")).first().ts is None
