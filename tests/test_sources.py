"""File readers and writers, directory ingest, SQL views and small table operators."""

import os
import tempfile

from pyspark.sql import functions as F

from claimlens.functions import lenient_cast, repair_age
from claimlens.operators import basic
from claimlens.sources import files
from claimlens.sources.extracts import ingest_directory
from claimlens.sources.sql import run_sql


def test_csv_round_trip_keeps_null_empty_spaces_and_newlines(spark):
    rows = [("a", None, ""), (" b ", "x,y", 'q"uo"te'), ("multi\nline", "NULL", "  "), (None, None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = files.write_csv(df, tempfile.mkdtemp(prefix="run-csv-") + "/t", 2)
    back = files.read_csv(spark, path, ["c1", "c2", "c3"])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_large_csv_is_read_by_several_tasks(spark):
    rows = [(str(i), "first\r\nsecond \x1bn \\n", None if i % 3 else "") for i in range(5000)]
    df = spark.createDataFrame(rows, "id string, note string, more string")
    path = files.write_csv(df, tempfile.mkdtemp(prefix="run-csv-") + "/t", 1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = files.read_csv(spark, path, df.columns)
        tasks = back.select(F.spark_partition_id()).distinct().count()
        assert tasks > 4 and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_of_other_programs_may_break_lines_in_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write('a,b\n1,"two\nlines"\n')
    assert [tuple(r) for r in files.read_csv(spark, folder, multi_line=True).collect()] == [("1", "two\nlines")]


def test_read_tsv_pads_and_truncates(spark):
    folder = tempfile.mkdtemp(prefix="run-tsv-")
    with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8") as fh:
        fh.write('a\tb\n"a"\tb\tc\na\tb\tc\td\n')
    got = files.read_tsv(spark, folder, ["x", "y", "z"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", None), ('"a"', "b", "c"), ("a", "b", "c")]


def test_ingest_directory_by_source_name(spark):
    src = tempfile.mkdtemp(prefix="run-dir-")
    # Made-up extract files for the test.
    with open(os.path.join(src, "Global_DataDictionary_201901_000.txt"), "w", encoding="utf-8") as fh:
        fh.write("U103-01\t17\tpoor\t2019\r\nU103-01\t11\tNULL\n\nX\tY\tZ\tW\tV\n")
    with open(os.path.join(src, "Unknown_201901_000.txt"), "w", encoding="utf-8") as fh:
        fh.write("a\tb\n")
    dst = tempfile.mkdtemp(prefix="run-out-")
    written = ingest_directory(spark, src, dst)
    table = files.read_csv(spark, written["Global_DataDictionary"], ["Type", "Code", "Desc", "DT"]).collect()
    assert sorted(tuple(r) for r in table) == [("U103-01", "11", "NULL", None), ("U103-01", "17", "poor", "2019"),
                                               ("X", "Y", "Z", "W")]
    tolerant = ingest_directory(spark, src, tempfile.mkdtemp(prefix="run-out-"), tolerant=True)
    table = files.read_csv(spark, tolerant["Global_DataDictionary"], ["Type", "Code", "Desc", "DT"]).collect()
    assert sorted(tuple(r) for r in table) == [("U103-01", "11", None, None), ("U103-01", "17", "poor", "2019")]


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([("o'brien", 1), ("x", 2)], "Name string, v int")
    got = run_sql(spark, "SELECT v FROM people WHERE Name = :name", {"people": df}, {"name": "o'brien"}).collect()
    assert [r["v"] for r in got] == [1]


def test_casts_and_age_repair(spark):
    df = spark.createDataFrame([("12.7", "99000019500000001X", 2017, "60"), ("x", "990000195000001", 2017, "60.9"),
                                (None, "99000019500000001x", None, None)],
                               "v string, cert string, dt int, age string")
    got = df.select(lenient_cast("v", "int"), lenient_cast("v", "double"),
                    repair_age("cert", "dt", "age")).collect()
    assert [tuple(r) for r in got] == [(12, 12.7, 67), (None, None, 60), (None, None, None)]


def test_basic_operators(spark):
    df = spark.createDataFrame([("a", 2019, "17", None, 3), ("b", 2018, "11", "x", -1), ("c", 2019, None, "66666", 0)],
                               "k string, DT int, PersonalType string, DiseaseCode string, DaysInHos int")
    assert basic.filter_rows(df, DT=2019, k=["a", "c"], PersonalType=None).count() == 2
    assert [r["cohort"] for r in basic.with_cohort(df).orderBy("k").collect()] == [0, 1, 1]
    assert basic.drop_incomplete(df, ["DiseaseCode"]).count() == 2
    assert basic.drop_invalid_stays(df).count() == 2
    assert basic.exclude_values(df, "DiseaseCode", ["66666"]).count() == 2
    assert basic.exclude_values(df, "DiseaseCode", ["66666"], keep_null=False).count() == 1
    filled = basic.fill_missing(df).orderBy("k").collect()
    assert filled[0]["DiseaseCode"] == "0" and filled[2]["PersonalType"] == "0"
    totals = basic.grand_totals(df.select("DT", "DaysInHos")).first()
    assert totals["DT"] == 6056 and totals["DaysInHos"] == 2
    assert [r["k"] for r in basic.sort_report(df, [("DT", True), ("k", False)]).collect()] == ["a", "c", "b"]
    projected = basic.project_columns(df, keep=["k", "DT"], rename={"DT": "year"})
    assert projected.columns == ["k", "year"] and basic.preview(df, 2).count() == 2
    assert basic.project_columns(df, drop=["DT"]).columns == ["k", "PersonalType", "DiseaseCode", "DaysInHos"]
