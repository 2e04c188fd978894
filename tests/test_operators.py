"""Operators on small hand-built tables with repeated rows, NULLs and ties."""

import math

import pytest
from pyspark.sql import functions as F

from claimlens.ml.classification import classification_score
from claimlens.operators import demography, diseases, drugs, fees, search
from claimlens.operators.dedupe import keep_one_per_key
from claimlens.operators.warehouse import WIDE_COLUMNS, clean_claims
from claimlens.sources.extracts import read_tolerant, split_extract_lines

REPORT_SCHEMA = ("drugName string, " + ", ".join(f"m{m} bigint" for m in range(1, 13))
                 + ", year int, type int, drugType string, sum bigint")


def wide_row(**values):
    base = {c: None for c in WIDE_COLUMNS}
    base.update({"HosRegisterCode": "ZY1", "Name": "n", "Sex": "1", "Age": "60", "CertificateCode": None,
                 "DiseaseCode": "10001", "InHosDate": "2017-03-01 10:00:00", "OutHosDate": "2017-03-04 10:00:00",
                 "RegisterDate": "2017-03-01 12:00:00", "DT": "2017", "TotalFee": "100.00", "RealComp": "100.00",
                 "SelfPay": "0.00", "PersonalType": "17"})
    base.update(values)
    return tuple(base[c] for c in WIDE_COLUMNS)


def wide_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in WIDE_COLUMNS))


def test_keep_one_per_key_order_and_partitioning(spark):
    rows = [("k1", "2018", "b"), ("k1", "2019", None), ("k1", "2019", "a"), ("k1", None, "0"),
            ("k2", "2017", None), ("k2", "2017", "z"), ("k3", None, None)]
    df = spark.createDataFrame(rows, "k string, DT string, v string")
    expected = {("k1", "2019", "a"), ("k2", "2017", "z"), ("k3", None, None)}
    for parts in (1, 3, 7):
        got = keep_one_per_key(df.repartition(parts), ["k"], latest=F.col("DT").try_cast("int")).collect()
        assert {tuple(r) for r in got} == expected


def test_clean_claims_repairs_age_and_filters(spark):
    rows = [
        wide_row(HosRegisterCode="A", CertificateCode="99000019500000001X", Age="60"),
        wide_row(HosRegisterCode="B", CertificateCode="99000019500000001X", Age=None),
        wide_row(HosRegisterCode="C", CertificateCode="990000195000001", Age="60"),
        wide_row(HosRegisterCode="D", CertificateCode=None, Age="60.7"),
        wide_row(HosRegisterCode="E", OutHosDate=None),
        wide_row(HosRegisterCode="F", DiseaseCode=None),
        wide_row(HosRegisterCode="G", OutHosDate="2017-02-27 10:00:00"),
        wide_row(HosRegisterCode="H", OutHosDate="2017-02-30 10:00:00"),
        wide_row(HosRegisterCode="I", DiseaseCode="10023.0", Sex="女性", Age="abc"),
    ]
    got = {r["HosRegisterCode"]: r for r in clean_claims(wide_df(spark, rows)).collect()}
    assert set(got) == {"A", "B", "C", "D", "I"}
    assert got["A"]["Age"] == 67 and got["B"]["Age"] == 67 and got["C"]["Age"] == 60 and got["D"]["Age"] == 60
    assert got["I"]["Age"] == 0 and got["I"]["DiseaseCode"] == "10023" and got["I"]["Sex"] == "女"
    assert got["A"]["Sex"] == "男" and got["A"]["DaysInHos"] == 3 and got["A"]["ItemName"] == "0"


def test_reimbursement_counts_each_admission_once(spark):
    rows = [wide_row(ItemCode=f"I{i}", Count="1") for i in range(3)]
    lines = clean_claims(wide_df(spark, rows + rows[:1]))
    got = fees.yearly_reimbursement(lines).collect()
    assert [(r["DT"], float(r["Fee"])) for r in got] == [(2017, 100.0)]


def test_quantities_clamped_in_report_but_not_in_matrix(spark):
    rows = [wide_row(DrugName="药(5mg)", CompRatio_Type="甲类", Count="5"),
            wide_row(DrugName="药（１０ｍｇ）", CompRatio_Type="甲类", Count="-2"),
            wide_row(DrugName=None, ItemName="x", Count="9")]
    lines = clean_claims(wide_df(spark, rows))
    report = drugs.drug_monthly_quantity(lines).collect()
    assert len(report) == 1 and report[0]["drugName"] == "药" and report[0]["m3"] == 5 and report[0]["sum"] == 5
    matrix = drugs.drug_matrix(lines).collect()
    assert [(r["drugName"], r["quantity"]) for r in matrix] == [("药", 3)]


def test_drug_yearly_fee_truncates_each_line(spark):
    rows = [wide_row(DrugName="d", FeeSum="1.90"), wide_row(DrugName="d", FeeSum="1.90")]
    lines = clean_claims(wide_df(spark, rows))
    assert fees.drug_yearly_fee(lines).first()["fee_2017"] == 2
    assert float(fees.drug_yearly_fee(lines, truncate=False).first()["fee_2017"]) == pytest.approx(3.8)


def test_top_rows_per_drug_year_ties(spark):
    def report(sums):
        return spark.createDataFrame(
            [(f"x{i}" if False else "x", *([0] * 12), 2019, i % 2, "甲类" if i == 0 else "乙类", s)
             for i, s in enumerate(sums)], REPORT_SCHEMA)

    def kept(sums):
        df = report(sums).withColumn("rank", F.lit(1))
        type_rows = df.select("type", "drugType").collect()
        out = set()
        for t, d in {(r["type"], r["drugType"]) for r in type_rows}:
            out |= {r["sum"] for r in drugs.top_rows_per_drug_year(df, t, d).collect()}
        return out

    assert kept([9, 7, 5]) == {9, 7}
    assert kept([9, 7, 7]) == {9}
    assert kept([9, 9, 9]) == set()


def test_cohort_compare_fills_missing_cohort_with_zeros(spark):
    rows = [("a", *([1] * 12), 2019, 0, "甲类", 12), ("b", *([0] * 12), 2019, 0, "甲类", 0),
            ("b", *([2] * 12), 2019, 1, "甲类", 24)]
    got = drugs.top_drugs_cohort_compare(spark.createDataFrame(rows, REPORT_SCHEMA), n=20).collect()
    by = {(r["drugName"], r["type"]): r for r in got}
    assert by[("a", 1)]["sum"] == 0 and by[("a", 1)]["rank"] == 1 and by[("a", 1)]["m5"] == 0
    assert by[("b", 1)]["sum"] == 24 and by[("b", 0)]["rank"] == 2
    assert len(got) == 4


@pytest.mark.parametrize("counts,expected", [
    ((1, 2, 8), (1.0, 3.0, 1.0)), ((0, 1, 4), (0.0, 3.0, 1.0)), ((4, 1, 4), (-0.75, 3.0, 1.0)),
    ((0, 0, 5), (0.0, 0.0, None)), ((2, 0, 0), (-1.0, 0.0, -1.0)),
])
def test_disease_growth_rates(spark, counts, expected):
    rows = []
    for year, n in zip((2017, 2018, 2019), counts):
        rows += [(f"{year}-{i}", "病 (甲)", year, "17", "男", 30, 0.0) for i in range(n)]
    adm = spark.createDataFrame(rows, "HosRegisterCode string, DiseaseName string, DT int, PersonalType string, "
                                      "Sex string, Age int, SelfPay double")
    r = diseases.disease_growth(adm).first()
    assert r["DiseaseName"] == "病" and (r["c2017"], r["c2018"], r["c2019"]) == counts
    got = (r["rate01"], r["rate02"], r["averageRate"])
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e)


def test_disease_counts_by_age_bands_and_order(spark):
    rows = [("1", "b", 2019, "17", "男", 5, 10.9), ("2", "a", 2019, "17", "男", 7, 1.0),
            ("3", "b", 2019, "17", "男", 95, 3.0), ("4", "0", 2019, "17", "男", 5, 1.0),
            ("5", None, 2019, "17", "9", 5, 1.0), ("6", "a", 2019, "17", "男", 3, 2.5)]
    adm = spark.createDataFrame(rows, "HosRegisterCode string, DiseaseName string, DT int, PersonalType string, "
                                      "Sex string, Age int, SelfPay double")
    got = {r["age"]: r for r in diseases.disease_counts_by_age(adm).collect()}
    assert len(got) == 10
    assert [(x["name"], x["value"]) for x in got["0-9"]["DiseaseNumList"]] == [("a", 2), ("b", 1)]
    assert got["0-9"]["DiseaseList"] == ["a", "b"]
    assert got["90以上"]["DiseaseList"] == ["b"] and got["40-49"]["DiseaseList"] == []
    fee = {r["age"]: r for r in diseases.disease_selfpay_by_age(adm).collect()}
    assert [(x["name"], x["value"]) for x in fee["0-9"]["DiseaseFeeList"]] == [("b", 10), ("a", 3)]
    top = diseases.top_diseases_per_band(diseases.disease_counts_by_age(adm), k=1).collect()
    assert {r["age"]: r["names"] for r in top}["0-9"] == ["a"]


def test_age_pyramid_and_histogram(spark):
    rows = [("1", "17", "男", 2019, 9), ("2", "17", "女", 2019, 90), ("3", "17", "男", 2019, 104),
            ("4", "17", "9", 2019, 30), ("5", "17", "男", 2019, -1)]
    adm = spark.createDataFrame(rows, "HosRegisterCode string, PersonalType string, Sex string, DT int, Age int")
    pyramid = {r["band"]: r for r in demography.age_pyramid(adm).collect()}
    assert len(pyramid) == 10 and pyramid[0]["male"] == -1 and pyramid[9]["male"] == -1 and pyramid[9]["female"] == 1
    assert pyramid[9]["label"] == "90以上" and pyramid[3]["male"] == 0
    hist = {r["sex"]: r["data"] for r in demography.age_histogram_json(adm).collect()}
    assert hist["男"] == '{"data":[1,0,0,0,0,0,0,0,0,1]}' and hist["女"] == '{"data":[0,0,0,0,0,0,0,0,0,1]}'
    bands = {r["Sex"]: r for r in demography.age_bands_by_sex(adm).collect()}
    assert bands["男"]["A"] == 1 and bands["男"]["J"] == 1 and bands["9"]["G"] == 1


def test_patient_history_keeps_namesakes_apart(spark):
    import datetime as dt
    rows = [("ID1", "同名", "Z1", dt.date(2019, 1, 1), dt.date(2019, 1, 3), 2),
            ("ID2", "同名", "Z2", dt.date(2019, 2, 1), dt.date(2019, 2, 2), 1),
            ("ID2", "同名", "Z3", dt.date(2019, 3, 1), dt.date(2019, 3, 5), 4)]
    df = spark.createDataFrame(rows, "CertificateCode string, Name string, HosRegisterCode string, "
                                     "InHosDate date, OutHosDate date, DaysInHos int")
    df = df.select("*", F.lit(60).alias("Age"), F.lit("男").alias("Sex"), F.lit("d").alias("Desc"),
                   F.lit("a").alias("AllName"), F.lit(1).alias("TotalFee"))
    got = {r["CertificateCode"]: r for r in search.patient_history(df).collect()}
    assert got["ID1"]["Times"] == 1 and got["ID2"]["Times"] == 2
    assert [v["HosRegisterCode"] for v in got["ID2"]["Info"]] == ["Z2", "Z3"]
    assert got["ID2"]["Info"][1]["InHosDate"] == "2019-03-01" and got["ID2"]["Info"][1]["DayInHos"] == 4


def test_paginate_pages_are_stable_and_disjoint(spark):
    import datetime as dt
    rows = [(f"Z{i:03d}", dt.date(2019, 1, 1 + i % 5)) for i in range(47)]
    df = spark.createDataFrame(rows, "HosRegisterCode string, InHosDate date").repartition(4)
    pages = [search.paginate(df, p, 20).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 7, 0]
    seen = [r["HosRegisterCode"] for p in pages for r in p]
    assert len(set(seen)) == 47 and [r["row"] for p in pages for r in p] == list(range(1, 48))
    assert search.paginate(df, 2, 20).collect() == pages[1]


def test_next_page_continues_where_the_last_one_ended(spark):
    import datetime as dt
    rows = [(f"Z{i:03d}" if i else None, dt.date(2019, 1, i % 5) if i % 5 else None) for i in range(47)]
    df = spark.createDataFrame(rows, "HosRegisterCode string, InHosDate date").repartition(4)
    last, seen = None, []
    while page := search.next_page(df, last, 9).collect():
        seen += page
        last = page[-1]
    assert seen == search.paginate(df, 1, 100).collect()


def test_search_binds_value_as_text(spark):
    df = spark.createDataFrame([("x' OR '1'='1", "Z1"), ("y", "Z2")], "Name string, HosRegisterCode string")
    for c in search.SEARCH_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    assert search.search_admissions(df, "name", "x' OR '1'='1").count() == 1
    assert search.search_admissions(df, "name", "' OR 1=1 --").count() == 0


def test_extract_splitting_rules(spark):
    # Made-up delivered lines for the test: short, exact, long, NULL token, CR, empty, repeated.
    lines = [
        ("Comp_HosCostMain_201901_000.txt", 1, "a\tb"),
        ("Comp_HosCostMain_201901_000.txt", 2, "\t".join("abcdefghi")),
        ("Comp_HosCostMain_201901_000.txt", 3, "\t".join("abcdefghijk")),
        ("Comp_HosCostMain_201901_000.txt", 4, 'NULL\t"q"\t \t\r'),
        ("Comp_HosCostMain_201901_000.txt", 5, ""),
        ("Comp_HosCostMain_201901_000.txt", 5, ""),
        ("Comp_HosCostMain_201901_000.txt", 2, "\t".join("abcdefghi")),
        ("Other_Thing_201901_000.txt", 1, "x\ty"),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    got = {(r["source_file"][:5], r["line_no"]): r for r in split_extract_lines(df).collect()}
    assert len(got) == 5
    assert got[("Comp_", 1)]["fields"] == ["a", "b"] + [None] * 7
    assert got[("Comp_", 3)]["fields"] == list("abcdefghi")
    assert got[("Comp_", 4)]["fields"] == ["NULL", '"q"', " ", ""] + [None] * 5
    assert got[("Comp_", 1)]["table_name"] == "Comp_HosCostMain"
    assert got[("Other", 1)]["fields"] is None
    tolerant = {r["line_no"]: r for r in read_tolerant(df).collect()}
    assert set(tolerant) == {1, 2, 4}
    assert tolerant[4]["fields"] == [None, '"q"', " ", ""] + [None] * 5


def test_length_of_stay_by_disease_against_brute_force(spark):
    import random
    rng = random.Random(5)
    rows = [(f"Z{i}", "病" if i % 3 else "伤 (轻)", 2019, "17" if i % 2 else "11", rng.randint(0, 60))
            for i in range(3000)]
    rows += [("N1", None, 2019, "17", 4), ("N2", "0", 2019, "17", 5)]
    adm = spark.createDataFrame(rows, "HosRegisterCode string, DiseaseName string, DT int, PersonalType string, "
                                      "DaysInHos int")
    got = {(r["PersonalType"], r["DiseaseName"]): r for r in diseases.length_of_stay_by_disease(adm).collect()}
    assert len(got) == 4
    for (cohort_id, name), r in got.items():
        days = sorted(d for _, n, _, t, d in rows if n and n != "0" and ((t == "17") == (cohort_id == 0))
                      and (n.split(" ")[0] == name))
        assert r["admissions"] == len(days) and r["max_days"] == days[-1]
        assert r["mean_days"] == pytest.approx(sum(days) / len(days))
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            below = sum(d < r[col] for d in days) / len(days)
            at_or_below = sum(d <= r[col] for d in days) / len(days)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_next_admission_across_range_partitions(spark):
    import datetime as dt
    from claimlens.operators.readmission import next_admission, readmission_rate

    # A hot patient with many stays, plus ordinary patients and an unknown ID.
    rows = [("HOT", f"H{i:03d}", dt.date(2019, 1, 1) + dt.timedelta(days=3 * i),
             dt.date(2019, 1, 2) + dt.timedelta(days=3 * i)) for i in range(60)]
    rows += [("P1", "A1", dt.date(2019, 1, 1), dt.date(2019, 1, 5)), ("P1", "A2", dt.date(2019, 2, 20),
                                                                        dt.date(2019, 2, 21)),
             ("P2", "B1", dt.date(2019, 3, 1), dt.date(2019, 3, 2)), ("P2", "B0", dt.date(2019, 3, 1),
                                                                        dt.date(2019, 3, 3)),
             ("0", "U1", dt.date(2019, 1, 1), dt.date(2019, 1, 2))]
    adm = spark.createDataFrame(rows, "CertificateCode string, HosRegisterCode string, InHosDate date, "
                                      "OutHosDate date").withColumn("PersonalType", F.lit("17")).withColumn(
        "DT", F.lit(2019))
    expected = {}
    by_patient = {}
    for r in rows:
        if r[0] != "0":
            by_patient.setdefault(r[0], []).append(r)
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r[2], r[1]))
        for a, b in zip(stays, stays[1:] + [None]):
            expected[a[1]] = (b[1], b[2]) if b else (None, None)
    for parts in (1, 4, 13):
        got = {r["HosRegisterCode"]: (r["next_code"], r["next_in"]) for r in next_admission(adm, parts).collect()}
        assert got == expected
    rate = readmission_rate(adm, partitions=5).first()
    readmitted = sum(1 for code, (nc, ni) in expected.items() if ni is not None and
                     0 <= (ni - [r[3] for r in rows if r[1] == code][0]).days <= 30)
    assert rate["admissions"] == len(expected) and rate["readmitted"] == readmitted


def test_audit_flags_list_offending_admissions(spark):
    from claimlens.operators.quality import audit_claims, audit_flags

    rows = [wide_row(HosRegisterCode="A", OutHosDate=None),
            wide_row(HosRegisterCode="B", OutHosDate="2017-02-01 00:00:00"),
            wide_row(HosRegisterCode="C", DiseaseCode="66666.0"),
            wide_row(HosRegisterCode="D", CertificateCode="99000019500000001X", Age="60"),
            wide_row(HosRegisterCode="E", CertificateCode="99000019500000001X", Age="67"),
            wide_row(HosRegisterCode="E", CertificateCode="99000019500000001X", Age="67", ItemCode="x")]
    flags = {r["HosRegisterCode"]: r for r in audit_flags(wide_df(spark, rows)).collect()}
    assert flags["A"]["null_discharge"] and not flags["A"]["bad_stay"]
    assert flags["B"]["bad_stay"] and flags["C"]["code_66666"] and flags["D"]["age_mismatch"]
    assert not any(flags["E"][r] for r in ("null_discharge", "bad_stay", "code_66666", "age_mismatch"))
    assert tuple(audit_claims(wide_df(spark, rows)).first()) == (1, 1, 1, 1)


def test_wide_matrices_hold_the_long_values(spark):
    long_drugs = spark.createDataFrame([("Z1", "a", 3), ("Z1", "b", -1), ("Z2", "a", 2)],
                                       "HosRegisterCode string, drugName string, quantity bigint")
    wide = {r["HosRegisterCode"]: r for r in drugs.drug_matrix_wide(long_drugs, ["a", "b", "c"]).collect()}
    assert (wide["Z1"]["a"], wide["Z1"]["b"], wide["Z1"]["c"]) == (3, -1, 0)
    assert (wide["Z2"]["a"], wide["Z2"]["b"]) == (2, 0)
    long_dis = spark.createDataFrame([("Z1", "x", 1), ("Z2", "y", 1)], "HosRegisterCode string, DiseaseName string, "
                                                                       "value bigint")
    wide = {r["HosRegisterCode"]: r for r in diseases.disease_matrix_wide(long_dis, ["x", "y"]).collect()}
    assert (wide["Z1"]["x"], wide["Z1"]["y"], wide["Z2"]["x"], wide["Z2"]["y"]) == (1, 0, 0, 1)
