"""Stays of one patient that overlap in time, which can't both be true.

Of two overlapping stays, the later one begins while the earlier one lasts. So
the earlier stay is listed once for each period that it touches, and meets the
later one in the period in which that begins. Every pair meets exactly once, and
a patient with very many stays is spread over the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.readmission import UNKNOWN_ID

PERIOD_DAYS = 8


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def overlapping_stays(admissions: DataFrame) -> DataFrame:
    """Pairs of admissions of one patient that share at least one night, with the number of shared nights.

    ``HosRegisterCode`` is the stay that begins first; of stays that begin on the
    same day, the one with the smaller code. Admissions without a known patient ID
    and stays without a night overlap with nothing.
    """
    stays = admissions.where(
        (F.col("CertificateCode") != UNKNOWN_ID) & (F.col("OutHosDate") > F.col("InHosDate"))
    ).select("CertificateCode", "HosRegisterCode", F.col("InHosDate").alias("begins"), F.col("OutHosDate").alias("ends"))
    last_night = F.date_sub("ends", 1)
    first = stays.withColumn("period", F.explode(F.sequence(_period(F.col("begins")), _period(last_night))))
    second = stays.select("CertificateCode", _period(F.col("begins")).alias("period"), F.col("HosRegisterCode").alias("OtherCode"),
                          F.col("begins").alias("other_begins"), F.col("ends").alias("other_ends"))
    in_order = (F.col("begins") < F.col("other_begins")) | (
        (F.col("begins") == F.col("other_begins")) & (F.col("HosRegisterCode") < F.col("OtherCode")))
    pairs = first.join(second, ["CertificateCode", "period"]).where(in_order & (F.col("ends") > F.col("other_begins")))
    nights = F.datediff(F.least("ends", "other_ends"), F.col("other_begins"))
    return pairs.select("CertificateCode", "HosRegisterCode", "OtherCode", nights.alias("nights"))
