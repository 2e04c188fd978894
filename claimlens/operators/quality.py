"""Data-quality jobs: rule audits, purges and repairs of admission extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    length_of_stay,
    length_of_stay_strict,
    lenient_decimal,
    lenient_int,
    normalize_sex,
    strip_float_suffix,
)
from claimlens.operators.warehouse import ADMISSION_COLUMNS, NATIONAL_ID, latest_settlements

# Disease code used as a placeholder for "no diagnosis".
PLACEHOLDER_DISEASE = "66666"


AUDIT_RULES = ["null_discharge", "bad_stay", "code_66666", "age_mismatch"]


def audit_flags(wide: DataFrame) -> DataFrame:
    """One row per admission of the raw wide table (or raw admission rows) with
    a boolean column per cleaning rule it breaks: null_discharge, bad_stay
    (stay not computable or negative), code_66666 and age_mismatch (age
    disagreeing with a valid ID). Filter on a flag to list the offending rows."""
    adm = wide.select(*ADMISSION_COLUMNS).distinct()
    stay = length_of_stay("InHosDate", "OutHosDate")
    dt = F.col("DT").try_cast("int")
    age = lenient_int("Age")
    id_age = dt - F.substring("CertificateCode", 7, 4).cast("int")
    mismatch = F.col("CertificateCode").rlike(NATIONAL_ID) & dt.isNotNull() & (age.isNull() | (age != id_age))
    return adm.select(
        *ADMISSION_COLUMNS,
        F.col("OutHosDate").isNull().alias("null_discharge"),
        (F.col("OutHosDate").isNotNull() & (stay.isNull() | (stay < 0))).alias("bad_stay"),
        F.coalesce(F.substring("DiseaseCode", 1, 5) == PLACEHOLDER_DISEASE, F.lit(False)).alias("code_66666"),
        F.coalesce(mismatch, F.lit(False)).alias("age_mismatch"),
    )


def audit_claims(wide: DataFrame) -> DataFrame:
    """Count admissions that break each cleaning rule (see ``audit_flags``).

    An admission can count in several columns. Accepts the wide table or raw
    admission rows (the same admissions); runs as one aggregation.
    """
    return audit_flags(wide).agg(*[F.count_if(F.col(r)).alias(r) for r in AUDIT_RULES])


def _invalid_line() -> F.Column:
    return (F.col("DiseaseCode") == PLACEHOLDER_DISEASE) | (F.col("DaysInHos") < 0)


def purge_invalid_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines without the placeholder disease code or a negative stay."""
    return lines.where(~F.coalesce(_invalid_line(), F.lit(False)))


def count_invalid_lines(lines: DataFrame) -> int:
    """Number of lines a purge would remove; 0 after a purge."""
    return lines.where(F.coalesce(_invalid_line(), F.lit(False))).count()


def stay_length_strict(register: DataFrame) -> DataFrame:
    """Each admission record with DaysInHos from full timestamps, -1 when either is invalid."""
    return register.select(
        "HosRegisterCode", "InHosDate", "OutHosDate",
        length_of_stay_strict("InHosDate", "OutHosDate").alias("DaysInHos"),
    )


def legacy_extract_fix(register: DataFrame) -> DataFrame:
    """Admission extract with one trailing '.0' stripped from disease codes and
    numeric or long sex codes mapped to '男' and '女'; other columns unchanged."""
    fixed = {"DiseaseCode": strip_float_suffix("DiseaseCode"), "Sex": normalize_sex("Sex")}
    return register.select(*[fixed.get(c, F.col(c)).alias(c) for c in register.columns])


def reconcile_settlements(register: DataFrame, costs: DataFrame, details: DataFrame) -> DataFrame:
    """Admission codes that lack a register row, a settlement or lines, or whose amounts disagree.

    The latest settlement's total must equal its reimbursed plus self-paid part,
    and the sum of the code's prescription lines. Equal lines count once; they
    are found by a digest of all their columns, so a long admission is spread over
    tasks and whole lines are not shuffled.
    """
    amount = lambda c: F.coalesce(lenient_decimal(c), F.lit(0))
    has_code = F.col("HosRegisterCode").isNotNull()
    registered = register.where(has_code).select("HosRegisterCode").distinct().withColumn("registered", F.lit(True))
    settled = latest_settlements(costs).select(
        "HosRegisterCode", F.lit(True).alias("settled"), amount("TotalFee").cast("decimal(18,4)").alias("TotalFee"),
        (amount("RealComp") + amount("SelfPay")).cast("decimal(18,4)").alias("PaidFee"))
    digest = F.unhex(F.md5(F.to_json(F.struct(*details.columns))))
    lines = details.where(has_code).select("HosRegisterCode", "FeeSum", digest.alias("line")).distinct().groupBy(
        "HosRegisterCode").agg(F.sum(amount("FeeSum")).cast("decimal(18,4)").alias("LineFee"))
    found = registered.join(settled, "HosRegisterCode", "full").join(lines, "HosRegisterCode", "full").select(
        "HosRegisterCode", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("registered", "settled")],
        "TotalFee", "PaidFee", "LineFee")
    agrees = F.col("registered") & (F.col("TotalFee") == F.col("PaidFee")) & (F.col("TotalFee") == F.col("LineFee"))
    return found.where(~F.coalesce(agrees, F.lit(False)))
