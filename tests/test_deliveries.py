"""Loading deliveries in any order, grouping and repetition, and nested admission documents."""

import pytest
from pyspark.sql import functions as F

from claimlens.operators.documents import ITEM_FIELDS, PERSON_FIELDS, admission_documents
from claimlens.operators.warehouse import build_admissions, build_wide_table, clean_claims
from claimlens.plans import deliveries
from claimlens.plans.claims import claim_lines
from claimlens.sources.extracts import fields_as_columns, split_delivery
from claimlens.sources.tables import CLAIM_TABLES, EXTRACT_SOURCES, read_table
from tests.compare import same_multiset
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def given(spark):
    """Delivered lines, some malformed, and the admissions and lines that loading all of them at once must give."""
    folder = data_dir("sf0.001")
    made_up = [("Comp_HosRegister_201801_009.txt", 1, "\tno code"), ("Unknown_201801_000.txt", 1, "a\tb"),
               ("Join_Canton_201801_009.txt", 1, "\t".join("abcdefghij")), ("Join_Canton_201801_009.txt", 2, "\r")]
    lines = read_table(spark, folder, "delivery_lines").unionByName(spark.createDataFrame(made_up, "source_file string, line_no bigint, line string"))
    lines = lines.cache()
    split = split_delivery(lines).where("fields is not null")
    tables = {t: fields_as_columns(split, source) for source, t in EXTRACT_SOURCES.items()}
    tables["hos_register"] = tables["hos_register"].where("HosRegisterCode is not null")
    cleaned = clean_claims(build_wide_table(*[tables[t] for t in CLAIM_TABLES])).cache()
    diseases = read_table(spark, folder, "disease_dict")
    return lines, diseases, build_admissions(cleaned, diseases).collect(), cleaned.collect()


def months(first, last):
    return f"regexp_extract(source_file, '_([0-9]{{6}})', 1) between '{first}' and '{last}'"


ORDERS = {
    "all at once": ["true"],
    "newest first, some twice": [months("201901", "201912"), months("201806", "201912"), months("201701", "201805")],
    "persons and areas last": ["source_file not like 'Join%'", "source_file like 'Join%'"],
}


@pytest.mark.parametrize("order", ORDERS)
def test_any_order_of_deliveries_ends_alike(spark, given, tmp_path, order):
    lines, diseases, admissions, cleaned = given
    root = str(tmp_path / "store")
    for part in ORDERS[order]:
        deliveries.load_delivery(spark, lines.where(part), root)
    assert admissions and same_multiset(deliveries.current_admissions(spark, root, diseases).collect(), admissions)
    assert same_multiset(deliveries.current_lines(spark, root).collect(), cleaned)
    aside = {(r["source_file"], r["line_no"]) for r in deliveries.lines_set_aside(spark, root).collect()}
    assert {("Comp_HosRegister_201801_009.txt", 1), ("Unknown_201801_000.txt", 1), ("Join_Canton_201801_009.txt", 1)} <= aside


def test_stopped_run_leaves_no_trace_and_a_repeated_one_touches_nothing(spark, given, tmp_path, monkeypatch):
    lines, diseases, admissions, _ = given
    root = str(tmp_path / "store")
    deliveries.load_delivery(spark, lines.where(months("201701", "201812")), root)
    before = deliveries.current_admissions(spark, root, diseases).collect()
    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "line_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_delivery(spark, lines, root)
    assert same_multiset(deliveries.current_admissions(spark, root, diseases).collect(), before)
    deliveries.load_delivery(spark, lines, root)
    assert same_multiset(deliveries.current_admissions(spark, root, diseases).collect(), admissions)
    folder = deliveries.load_delivery(spark, lines, root)
    assert spark.read.parquet(f"{folder}/touched").count() == spark.read.parquet(f"{folder}/touched_lines").count() == 0


def test_documents_hold_every_line(spark):
    lines = claim_lines(spark, data_dir("sf0.001")).cache()
    # One admission gets 3,000 more lines, most of them equal.
    code = lines.agg(F.min("HosRegisterCode")).first()[0]
    one = lines.where(F.col("HosRegisterCode") == code).limit(1)
    more = one.crossJoin(spark.range(3_000)).withColumn("Count", F.greatest("id", F.lit(2_000)).cast("decimal(18,4)")).drop("id")
    rows = lines.unionByName(more)
    found = admission_documents(rows, most_lines=100).cache()
    sizes = found.select("HosRegisterCode", "part", "parts", F.size("DiseaseInHosInfo").alias("n")).collect()
    assert max(r["n"] for r in sizes) <= 100 and len({(r[0], r[1]) for r in sizes}) == len(sizes)
    large = [r for r in sizes if r["HosRegisterCode"] == code]
    assert sorted(r["part"] for r in large) == list(range(1, large[0]["parts"] + 1)) and len(large) >= 30
    items = found.select(*PERSON_FIELDS, F.explode("DiseaseInHosInfo").alias("i")).select("HosRegisterCode", *[f"i.{c}" for c in ITEM_FIELDS])
    assert same_multiset(items.collect(), rows.select("HosRegisterCode", *ITEM_FIELDS).collect())
