"""Readmission: each admission's next admission of the same patient.

A window partitioned by patient would put a patient with a very large share of
all admissions into one task. Instead the admissions are range-partitioned on
(patient, admission date, admission code), which splits even one patient's
history across tasks in order. The next row is found inside each range
partition; the last row of a partition takes the first row of the next
non-empty partition, from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import cohort
from claimlens.session import join_small, shared_dir

ORDER = ["CertificateCode", "InHosDate", "HosRegisterCode"]
# Patient IDs that identify nobody: the '0' fill of a missing ID.
UNKNOWN_ID = "0"


def next_admission(admissions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Admission rows with ``next_code`` and ``next_in``: the same patient's
    next admission in (InHosDate, HosRegisterCode) order, NULL for the last."""
    df = admissions.where(F.col("CertificateCode").isNotNull() & (F.col("CertificateCode") != UNKNOWN_ID))
    ranged = df.repartitionByRange(partitions, *ORDER) if partitions else df.repartitionByRange(*ORDER)
    # Both sides below must see the same partition boundaries, so the numbered rows are kept in the shared folder.
    shared_dir(df.sparkSession)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_part").orderBy(*ORDER)
    within = ranged.select(
        "*",
        F.lead("CertificateCode").over(w).alias("_next_cert"),
        F.lead("HosRegisterCode").over(w).alias("_next_code"),
        F.lead("InHosDate").over(w).alias("_next_in"),
    )
    firsts = ranged.groupBy("_part").agg(
        F.min(F.struct(*[F.col(c) for c in ORDER])).alias("first")
    )
    following = firsts.select(
        "_part",
        F.lead("first").over(Window.orderBy("_part")).alias("following"),
    )
    # One row per partition, so the boundary table is bounded by the partition count.
    stitched = join_small(within, following, "_part", bound=firsts)
    same_next = F.col("_next_cert").isNotNull()
    next_cert = F.when(same_next, F.col("_next_cert")).otherwise(F.col("following.CertificateCode"))
    next_code = F.when(same_next, F.col("_next_code")).otherwise(F.col("following.HosRegisterCode"))
    next_in = F.when(same_next, F.col("_next_in")).otherwise(F.col("following.InHosDate"))
    is_same_patient = next_cert == F.col("CertificateCode")
    return stitched.select(
        *admissions.columns,
        F.when(is_same_patient, next_code).alias("next_code"),
        F.when(is_same_patient, next_in).alias("next_in"),
    )


def readmission_rate(admissions: DataFrame, days: int = 30, partitions: int | None = None) -> DataFrame:
    """Share of admissions followed by the same patient's next admission within
    ``days`` days after discharge, per cohort and data year of the first stay.

    Admissions without a known patient ID are not counted.
    """
    nxt = next_admission(admissions, partitions)
    gap = F.datediff(F.col("next_in"), F.col("OutHosDate"))
    readmitted = F.col("next_in").isNotNull() & gap.between(0, days)
    out = nxt.groupBy(cohort().alias("PersonalType"), "DT").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(readmitted).alias("readmitted")
    )
    return out.select(
        "PersonalType", "DT", "admissions", "readmitted",
        (F.col("readmitted") / F.col("admissions")).alias("rate"),
    )
