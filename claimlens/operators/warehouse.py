"""From raw claim tables to the wide, cleaned-line and admission tables.

``build_wide_table`` joins the eight sources into one raw row per prescription
line; ``clean_claims`` types and cleans it; ``build_admissions`` reduces it to
one row per admission. Admission amounts repeat on every line of the first two,
so reports that sum TotalFee, RealComp or SelfPay must work at admission grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    lenient_decimal,
    lenient_int,
    normalize_sex,
    parse_date_prefix,
    repair_age,
    truncate_disease_code,
)
from claimlens.functions import numbers
from claimlens.operators.dedupe import dedupe_persons, keep_one_per_key
from claimlens.session import join_small, partition_join_hint

ADMISSION_COLUMNS = [
    "HosRegisterCode", "Name", "Sex", "Age", "CertificateCode", "DiseaseCode", "InHosDate",
    "OutHosDate", "RegisterDate", "DT", "TotalFee", "RealComp", "SelfPay", "CantonCode",
    "PersonalType", "AllName", "Desc",
]
LINE_COLUMNS = [
    "ItemCode", "ItemName", "ItemType", "DrugCatalog", "Count", "FeeSum", "AllowedComp",
    "UnallowedComp", "CompRatio", "ItemType_Name", "Expense_Type_Name", "DrugName", "CompRatio_Type",
]
WIDE_COLUMNS = ADMISSION_COLUMNS + LINE_COLUMNS
AMOUNT_COLUMNS = ["TotalFee", "RealComp", "SelfPay", "Count", "FeeSum", "AllowedComp", "UnallowedComp", "CompRatio"]

# Dictionary types that decode person type, item type and expense type.
PERSON_TYPE_DICT = "U103-01"
ITEM_TYPE_DICT = "U609-02"
EXPENSE_TYPE_DICT = "U608-04"

NATIONAL_ID = numbers.NATIONAL_ID


def item_catalog(drugs: DataFrame, treatments: DataFrame) -> DataFrame:
    """Both item catalogs as one list (ItemCode, DrugName, CompRatio_Type), every row kept."""
    cols = ["ItemCode", "DrugName", "CompRatio_Type"]
    return drugs.select(*cols).unionByName(treatments.select(*cols))


def item_lookup(drugs: DataFrame, treatments: DataFrame) -> DataFrame:
    """One (DrugName, CompRatio_Type) per ItemCode: a drug beats a treatment item,
    then the smallest pair wins, NULLs last."""
    cols = ["ItemCode", "DrugName", "CompRatio_Type"]
    both = drugs.select(*cols, F.lit(0).alias("source")).unionByName(
        treatments.select(*cols, F.lit(1).alias("source"))
    )
    best = both.groupBy("ItemCode").agg(
        F.min(
            F.struct(
                "source",
                F.col("DrugName").isNull().alias("n1"), "DrugName",
                F.col("CompRatio_Type").isNull().alias("n2"), "CompRatio_Type",
            )
        ).alias("b")
    )
    return best.select("ItemCode", "b.DrugName", "b.CompRatio_Type")


def dictionary_lookup(dictionary: DataFrame, dict_type: str, code_as: str, desc_as: str) -> DataFrame:
    """Code-to-description pairs of one dictionary type, latest year per code."""
    latest = keep_one_per_key(dictionary, ["Type", "Code"], latest=F.col("DT").try_cast("int"))
    return latest.where(F.col("Type") == dict_type).select(
        F.col("Code").alias(code_as), F.col("Desc").alias(desc_as)
    )


def latest_settlements(costs: DataFrame) -> DataFrame:
    """The amounts of the latest settlement of each admission code."""
    latest = keep_one_per_key(
        costs.where(F.col("HosRegisterCode").isNotNull())
        .select("HosRegisterCode", "TotalFee", "RealComp", "SelfPay", "SettlementDate"),
        ["HosRegisterCode"],
        latest=F.unix_timestamp(F.try_to_timestamp(F.col("SettlementDate"), F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
    return latest.drop("SettlementDate")


def join_costs(register: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the settlement amounts of the latest settlement; one row per admission stays one row."""
    return register.join(latest_settlements(costs), "HosRegisterCode", "left")


def join_person(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Add PersonalType and CantonCode from one person record per ID, replacing the admission's own."""
    people = dedupe_persons(persons).select("CertificateCode", "PersonalType", "CantonCode")
    return df.drop("PersonalType", "CantonCode").join(people, "CertificateCode", "left")


def join_canton(df: DataFrame, canton: DataFrame) -> DataFrame:
    """Add the full area name AllName of the latest record of each area code."""
    areas = keep_one_per_key(canton, ["CantonCode"], latest=F.col("DT").try_cast("int")).select(
        "CantonCode", "AllName"
    )
    return join_small(df, areas, "CantonCode", bound=canton)


def decode_dictionary(df: DataFrame, dictionary: DataFrame, dict_type: str, key: str, out: str) -> DataFrame:
    """Add ``out``, the description of code column ``key`` in one dictionary type."""
    return join_small(df, dictionary_lookup(dictionary, dict_type, key, out), key, bound=dictionary)


def join_item_catalog(lines: DataFrame, drugs: DataFrame, treatments: DataFrame) -> DataFrame:
    """Add DrugName and CompRatio_Type of each line's ItemCode (a drug beats a treatment item)."""
    return join_small(lines, item_lookup(drugs, treatments), "ItemCode",
                      bound=item_catalog(drugs, treatments))


def admission_table(
    hos_register: DataFrame,
    hos_cost: DataFrame,
    personal_record: DataFrame,
    canton: DataFrame,
    code_dictionary: DataFrame,
) -> DataFrame:
    """One raw row per admission with the 17 admission-level text columns.

    Each source keeps one row per key first. The person record supplies
    PersonalType and CantonCode (replacing the admission's own area), the area
    its full name and the dictionary the person-type description.
    """
    # Admission codes are never NULL; stating it keeps every branch that reads
    # these subplans identical, so Spark computes them once and reuses them.
    register = keep_one_per_key(hos_register.where(F.col("HosRegisterCode").isNotNull()), ["HosRegisterCode"])
    admissions = register.select("HosRegisterCode", "Name", "Sex", "Age", "CertificateCode", "DiseaseCode",
                                 "InHosDate", "OutHosDate", "RegisterDate", "DT", "CantonCode")
    admissions = join_person(join_costs(admissions, hos_cost), personal_record)
    admissions = join_canton(admissions, canton)
    admissions = decode_dictionary(admissions, code_dictionary, PERSON_TYPE_DICT, "PersonalType", "Desc")
    return admissions.select(*ADMISSION_COLUMNS)


def plain_lines(prescription_detail: DataFrame) -> DataFrame:
    """The columns of raw prescription lines that the wide table has, before any name is looked up."""
    return prescription_detail.select(
        "HosRegisterCode", "ItemCode", "ItemName", "ItemType", "DrugCatalog", "Count", "FeeSum",
        "AllowedComp", "UnallowedComp", "CompRatio",
    )


def name_items(lines: DataFrame, code_dictionary: DataFrame, drug_catalog: DataFrame, treat_item: DataFrame) -> DataFrame:
    """Add decoded item and expense types and catalog names to plain lines."""
    lines = decode_dictionary(lines, code_dictionary, ITEM_TYPE_DICT, "ItemType", "ItemType_Name")
    lines = decode_dictionary(lines, code_dictionary, EXPENSE_TYPE_DICT, "DrugCatalog", "Expense_Type_Name")
    return join_item_catalog(lines, drug_catalog, treat_item)


def line_table(
    prescription_detail: DataFrame,
    code_dictionary: DataFrame,
    drug_catalog: DataFrame,
    treat_item: DataFrame,
) -> DataFrame:
    """Raw prescription lines with decoded item and expense types and catalog names."""
    named = name_items(plain_lines(prescription_detail), code_dictionary, drug_catalog, treat_item)
    return named.select("HosRegisterCode", *LINE_COLUMNS)


def join_prescriptions(admissions: DataFrame, lines: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Admissions expanded to their lines; an admission without lines keeps one
    row with NULL line columns, and lines of unknown admissions are dropped.

    Lines drive an inner join with the admissions, where adaptive execution
    can split a hot admission across tasks. Admissions without lines are found
    by flagging them against the distinct admission codes of the lines
    (reduced map-side, so a hot admission costs one row). The flag join sits
    above the admission subplan, so both branches share that subplan.

    With ``bound``, a table with at least as many rows as there are admissions,
    both joins hash the admissions where few of them meet in a task, and then
    no task holds lines to sort them.
    """
    own = [c for c in lines.columns if c != "HosRegisterCode"]
    keys = (lines.where(F.col("HosRegisterCode").isNotNull()).select("HosRegisterCode").distinct()
            .withColumn("has_lines", F.lit(True)))
    # A broadcast would leave all this work to the few tasks that scan the lines.
    hint = "merge" if bound is None else partition_join_hint(admissions.sparkSession, bound)
    with_lines = lines.join(admissions.hint(hint), "HosRegisterCode", "inner")
    flagged = admissions.join(keys, "HosRegisterCode", "left")
    without_lines = flagged.where(F.col("has_lines").isNull()).select(
        *ADMISSION_COLUMNS, *[F.lit(None).cast("string").alias(c) for c in own]
    )
    return with_lines.select(*ADMISSION_COLUMNS, *own).unionByName(without_lines)


def build_wide_table(
    hos_register: DataFrame,
    hos_cost: DataFrame,
    personal_record: DataFrame,
    canton: DataFrame,
    code_dictionary: DataFrame,
    prescription_detail: DataFrame,
    drug_catalog: DataFrame,
    treat_item: DataFrame,
) -> DataFrame:
    """One raw 30-column text row per prescription line of each admission.

    Each input keeps one row per key first; repeated lines stay. Names of items are
    looked up after the join with the admissions, so that it shuffles only codes.
    """
    admissions = admission_table(hos_register, hos_cost, personal_record, canton, code_dictionary)
    lines = join_prescriptions(admissions, plain_lines(prescription_detail), bound=hos_register)
    return name_items(lines, code_dictionary, drug_catalog, treat_item).select(*WIDE_COLUMNS)


def _cleaned(df: DataFrame, columns: list[str]) -> DataFrame:
    in_date = parse_date_prefix("InHosDate")
    out_date = parse_date_prefix("OutHosDate")
    dt = lenient_int("DT")
    repaired_age = repair_age("CertificateCode", dt, "Age")
    typed = {
        "Sex": normalize_sex("Sex"),
        "Age": repaired_age,
        "DiseaseCode": truncate_disease_code("DiseaseCode"),
        "InHosDate": in_date,
        "OutHosDate": out_date,
        "DT": dt,
        **{c: lenient_decimal(c) for c in AMOUNT_COLUMNS},
    }
    zero = {c: F.lit(0) for c in ["Age", "DT"] + AMOUNT_COLUMNS}
    out = []
    for c in columns:
        expr = typed.get(c, F.col(c))
        if c in ("InHosDate", "OutHosDate"):
            out.append(expr.alias(c))
        else:
            out.append(F.coalesce(expr, zero.get(c, F.lit("0"))).alias(c))
    days = F.datediff(out_date, in_date)
    return (
        df.where(F.col("OutHosDate").isNotNull() & F.col("DiseaseCode").isNotNull() & (days >= 0))
        .select(*out, days.alias("DaysInHos"))
    )


def clean_claims(wide: DataFrame) -> DataFrame:
    """Typed, cleaned prescription lines with length of stay.

    Sex codes are normalized; rows without a discharge date or disease code, or
    with an invalid or negative stay, are dropped; disease codes keep five
    characters; numbers parse leniently; ages are recomputed from valid IDs;
    remaining NULL strings become '0' and NULL numbers 0.
    """
    return _cleaned(wide, WIDE_COLUMNS)


def clean_admission_rows(admissions: DataFrame) -> DataFrame:
    """The cleaning of ``clean_claims`` applied to raw admission rows.

    Every cleaning rule reads only admission-level columns, so these rows are
    exactly the distinct admission part of the cleaned lines; admission
    reports can use them without reading prescription lines at all.
    """
    return _cleaned(admissions, ADMISSION_COLUMNS)


def name_diseases(admissions: DataFrame, disease_dict: DataFrame) -> DataFrame:
    """Add DiseaseName from the disease dictionary by exact code, NULL when unknown."""
    names = disease_dict.select("DiseaseCode", "DiseaseName")
    return join_small(admissions, names, "DiseaseCode", bound=disease_dict).select(*ADMISSION_COLUMNS, "DaysInHos", "DiseaseName")


def build_admissions(lines: DataFrame, disease_dict: DataFrame) -> DataFrame:
    """One row per admission of stored cleaned lines, with DiseaseName.

    The admission columns are equal on all lines of an admission, so a distinct
    over them (combined map-side) gives one row per admission.
    """
    return name_diseases(lines.select(*ADMISSION_COLUMNS, "DaysInHos").distinct(), disease_dict)


def admission_fees(rows: DataFrame) -> DataFrame:
    """Admission-grain amounts from cleaned lines or admission rows: one row per admission."""
    return rows.select("HosRegisterCode", "DT", "PersonalType", "RegisterDate", "TotalFee", "RealComp",
                       "SelfPay").distinct()
