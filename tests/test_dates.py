"""Wall-clock date parsing and zone-free day arithmetic."""

import datetime as dt

from orderlens.functions.dates import floor_days_between, parse_timestamp

def test_parse_timestamp_layouts(spark):
    cases = [
        ("2018-01-02 10:00:00", dt.datetime(2018, 1, 2, 10)),
        (" 2018-01-02 10:00:00 ", dt.datetime(2018, 1, 2, 10)),
        ("\t2018-01-02 10:00:00\r\n", dt.datetime(2018, 1, 2, 10)),
        ("2018-01-02", dt.datetime(2018, 1, 2)),
        ("2018-01-02 10:05", dt.datetime(2018, 1, 2, 10, 5)),
        ("2018-01-02T10:05:06.5", dt.datetime(2018, 1, 2, 10, 5, 6, 500000)),
        ("2018-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("02/01/2018 10:00", None),
        ("N/A", None),
        ("nan", None),
        ("", None),
        (" ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [e for _, e in cases]

def test_floor_days_across_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2016-10-15 23:30:00", "2016-10-16 23:00:00"), ("2018-01-01 10:00:00", "2018-01-01 09:00:00")],
            "a string, b string",
        ).select(parse_timestamp("a").alias("a"), parse_timestamp("b").alias("b"))
        got = [r[0] for r in df.select(floor_days_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 23.5 wall-clock hours is 0 days; one hour early is -1
    assert got == [0, -1]
