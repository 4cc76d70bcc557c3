"""Observation date decoding and the values derived from it."""

from __future__ import annotations

from firstlight.functions.times import event_seconds, iso_text, utc_weekday, utc_year

VECTORS = [
    ("1970 01 01.00000", 0, "1970-01-01T00:00:00", 4),
    ("1970 01 01.00001", 1, "1970-01-01T00:00:01", 4),
    ("1969 12 31.99999", -1, "1969-12-31T23:59:59", 3),
    ("1801 01 01.82630", -5333055008, "1801-01-01T19:49:52", 4),
    ("1999 12 31.99999", 946684799, "1999-12-31T23:59:59", 5),
    ("2000 01 01.00000", 946684800, "2000-01-01T00:00:00", 6),
    ("2000 02 29.5    ", 951825600, "2000-02-29T12:00:00", 2),
    ("2000 02 29.5", 951825600, "2000-02-29T12:00:00", 2),
    ("2017 03 12.10417", 1489285800, "2017-03-12T02:30:00", 7),
    ("2018 12 31.75000", 1546279200, "2018-12-31T18:00:00", 1),
    ("2019 01 01.25000", 1546322400, "2019-01-01T06:00:00", 2),
]
INVALID = ["", "2001 02 29.00000", "2001 13 01.00000", "2001 01 00.00000", "2001 01 01.12x45", "2001 01 01.-1234",
           "2000 02 29.5\r", "2001-01-01.00000", None]


def _derive(spark, rows):
    df = spark.createDataFrame(rows, "date_text string")
    return df.select(
        "date_text",
        event_seconds("date_text").alias("ts"),
    ).select("date_text", "ts", iso_text("ts").alias("iso"), utc_weekday("ts").alias("wd"), utc_year("ts").alias("y"))


def test_date_vectors(spark):
    got = {r["date_text"]: r for r in _derive(spark, [(v[0],) for v in VECTORS]).collect()}
    for text, ts, iso, wd in VECTORS:
        r = got[text]
        assert (r["ts"], r["iso"], r["wd"], r["y"]) == (ts, iso, wd, int(iso[:4])), text


def test_invalid_dates_give_null(spark):
    got = _derive(spark, [(v,) for v in INVALID]).collect()
    assert [r["ts"] for r in got] == [None] * len(INVALID)


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [(v[0],) for v in VECTORS]
    before = sorted(map(tuple, _derive(spark, rows).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Kolkata", "Pacific/Kiritimati"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted(map(tuple, _derive(spark, rows).collect())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_every_fraction_rounds_like_the_fraction_of_a_day(spark):
    df = spark.range(100000).selectExpr("lpad(cast(id as string), 5, '0') AS f", "id")
    df = df.selectExpr("concat('1970 01 01.', f) AS date_text", "id").select(event_seconds("date_text").alias("ts"), "id")
    bad = df.where("ts <> cast(floor(id * 0.864 + 0.5) as long) OR ts >= 86400").count()
    assert bad == 0


def test_calendar_day_of_a_field(spark):
    import datetime

    from firstlight.functions.times import calendar_day

    df = spark.createDataFrame([("2000 02 29.5",), ("2001 02 29.5",), ("1801 01 01.82630",)], "d string")
    got = [r[0] for r in df.select(calendar_day("d")).collect()]
    assert got == [datetime.date(2000, 2, 29), None, datetime.date(1801, 1, 1)]
