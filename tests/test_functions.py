"""Column expressions on hand-made values, odd ones included."""

import math

from pyspark.sql import functions as F

from claimlens import functions as C


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_name(spark):
    values = ["Ａ１　丸（１０ｇ）", "a(b)c(d)e", "a(b", "(x)", None, "x (note\nmore) y", "（０．２５ｇ）片"]
    got = [r[0] for r in one_col(spark, values).select(C.normalize_name("v")).collect()]
    assert got == ["A1丸", "ae", "a(b", "", None, "xy", "片"]


def test_normalize_sex(spark):
    got = [r[0] for r in one_col(spark, ["1", "女性", "9", None, " 男", "男性", "2"]).select(
        C.normalize_sex("v")).collect()]
    assert got == ["男", "女", "9", None, " 男", "男", "女"]


def test_length_of_stay_loose_and_strict(spark):
    rows = [
        ("2017-02-28 23:00:00", "2017-03-01 01:00:00", 1, 1),
        ("2017-02-03", "2017-02-05", 2, -1),
        ("2017-02-03 10:00:00", "2017-02-30 00:00:00", None, -1),
        ("2017-02-03 10:00:00", None, None, -1),
        ("2017-02-10 10:00:00", "2017-02-03 10:00:00", -7, -7),
    ]
    df = spark.createDataFrame(rows, "i string, o string, loose int, strict int")
    got = df.select(C.length_of_stay("i", "o").alias("a"), C.length_of_stay_strict("i", "o").alias("b"),
                    "loose", "strict").collect()
    for r in got:
        assert r["a"] == r["loose"]
        assert r["b"] == r["strict"]


def test_lenient_int_truncates_toward_zero(spark):
    got = [r[0] for r in one_col(spark, ["12.7", "-12.7", "男", "-2.5", None, "7"]).select(
        C.lenient_int("v")).collect()]
    assert got == [12, -12, None, -2, None, 7]


def test_age_band(spark):
    got = [r[0] for r in one_col(spark, [9, 10, 89, 90, 104, -1, None], "int").select(C.age_band("v")).collect()]
    assert got == [0, 1, 8, 9, 9, None, None]
    labels = [r[0] for r in spark.range(10).select(C.age_band_label(F.col("id").cast("int"))).collect()]
    assert labels[0] == "0-9" and labels[8] == "80-89" and labels[9] == "90以上"


def test_disease_code_cuts(spark):
    df = one_col(spark, ["10023.0", "123.0", "66666", None])
    got = df.select(C.truncate_disease_code("v"), C.strip_float_suffix("v")).collect()
    assert [tuple(r) for r in got] == [("10023", "10023"), ("123.0", "123"), ("66666", "66666"), (None, None)]


def test_register_month_and_prefix(spark):
    df = one_col(spark, ["2019-03-05 10:00:00", "2019-13-01 00:00:00", "bad", "991200050008", "99120005"])
    got = df.select(C.register_month("v"), C.canton_prefix("v")).collect()
    assert [r[0] for r in got] == [3, None, None, None, None]
    assert got[3][1] == "99120005" and got[4][1] == "9912"


def test_json_int_array_round_trip(spark):
    df = spark.createDataFrame([([1, 0, 25, 3, 0, 0, 0, 0, 0, 90],)], "a array<int>")
    text = df.select(C.json_int_array("a").alias("t")).first()["t"]
    assert text == '{"data":[1,0,25,3,0,0,0,0,0,90]}'
    back = spark.createDataFrame([(text,)], "t string").select(C.parse_json_int_array("t")).first()[0]
    assert back == [1, 0, 25, 3, 0, 0, 0, 0, 0, 90] and not math.isnan(sum(back))


def test_cohort(spark):
    got = [r[0] for r in one_col(spark, ["17", "11", "0", None, "17 "]).select(C.cohort("v")).collect()]
    assert got == [0, 1, 1, 1, 1]


def test_month_series_sums_each_month_and_zero_fills(spark):
    df = spark.createDataFrame([(1, 2.5), (1, 1.0), (12, 4.0), (None, 9.0), (13, 7.0)], "month int, v double")
    row = df.agg(*C.month_series("v", "month", "q")).first()
    assert row["q1"] == 3.5 and row["q12"] == 4.0 and row["q6"] == 0
    assert sum(row[f"q{m}"] for m in range(1, 13)) == 7.5
