import datetime as dt

from pyspark.sql import functions as F

from questlog.functions import iso_instant, offset_to_seconds, seconds_to_offset, strip_space, words


def _one(spark, column, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column(F.col("v"))).collect()]


def test_offset_to_seconds_without_range_checks(spark):
    got = _one(spark, offset_to_seconds, ["00:02:40", "02:40", "40", "00:99:99", "100:00:00", "-1", "+5"])
    assert got == [160, 160, 40, 6039, 360000, -1, 5]


def test_offset_to_seconds_rejects_malformed(spark):
    got = _one(spark, offset_to_seconds, ["1:2:3:4", "a:b", "", None, "1::2", "١٢", "99999999999999999999"])
    assert got == [None] * 7


def test_seconds_to_offset_truncates_and_never_wraps(spark):
    got = _one(spark, seconds_to_offset, [160.9, 360000.0, None, 0.0, 59.999], "v double")
    assert got == ["00:02:40", "100:00:00", None, "00:00:00", "00:00:59"]


def test_seconds_to_offset_round_trips(spark):
    values = [0.0, 1.5, 61.0, 3599.9, 3600.0, 86399.0, 400000.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    back = df.select(offset_to_seconds(seconds_to_offset(F.col("v")))).collect()
    assert [r[0] for r in back] == [int(v) for v in values]


def test_iso_instant_accepts_fractions_and_offsets(spark):
    got = _one(
        spark,
        iso_instant,
        ["2026-06-10T14:23:53Z", "2026-06-10T14:23:53.123456Z", "2026-06-10T16:23:53+02:00", "bad", "2026-13-10T14:23:53Z",
         "2026-06-10 14:23:53Z", "2026-06-10T14:23:53", None],
    )
    assert got[0] == dt.datetime(2026, 6, 10, 14, 23, 53)
    assert got[1] == dt.datetime(2026, 6, 10, 14, 23, 53, 123456)
    assert got[2] == dt.datetime(2026, 6, 10, 14, 23, 53)
    assert got[3:] == [None] * 5


def test_strip_space_handles_unicode_whitespace(spark):
    # Made-up padded sentences with NBSP, thin space, ideographic space, CR and LF.
    got = _one(spark, strip_space, ["  ciao ", "　riga\r\n", "\t dentro \n fuori \t", "   ", None])
    assert got == ["ciao", "riga", "dentro \n fuori", "", None]


def test_words_keep_accented_letters(spark):
    got = _one(spark, words, ["Prova di Furtività, 12!", None, "tiro—salvezza"])
    assert got == [["prova", "di", "furtività", "12"], [], ["tiro", "salvezza"]]
