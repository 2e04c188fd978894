"""One nested document per admission, with its line items, in parts of a bounded size.

The array of a document is built in one task, so no document may hold more lines than
a stated number. The lines of a larger admission are dealt over several tasks, also
where most of them are equal, and come out as numbered parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import format_date

PERSON_FIELDS = ["HosRegisterCode", "PersonalType", "CertificateCode", "Name", "Sex", "Age", "DiseaseCode", "InHosDate",
                 "OutHosDate", "DT", "TotalFee", "RealComp", "SelfPay", "AllName", "Desc", "DaysInHos"]
ITEM_FIELDS = ["ItemName", "Count", "FeeSum", "AllowedComp", "UnallowedComp", "ItemType_Name", "Expense_Type_Name", "DrugName",
               "CompRatio_Type"]
MOST_LINES = 1_000


def _numbered(lines: DataFrame, most_lines: int) -> DataFrame:
    """Lines of large admissions (with ``tasks``, how many they are dealt over) with the part they belong to."""
    # Equal lines are counted and numbered, so that they too can be told apart and dealt out.
    same = lines.groupBy(*PERSON_FIELDS, *ITEM_FIELDS, "tasks").agg(F.count(F.lit(1)).alias("times"))
    each = same.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    dealt = each.withColumn("task", F.pmod(F.xxhash64(*ITEM_FIELDS, "copy"), F.col("tasks")))
    group = ["HosRegisterCode", "task"]
    sizes = dealt.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / most_lines).alias("parts"))
    before = Window.partitionBy("HosRegisterCode").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("parts").over(before), F.lit(0)).alias("start"),
                          F.sum("parts").over(Window.partitionBy("HosRegisterCode")).alias("parts"))
    at = F.row_number().over(Window.partitionBy(*group).orderBy(*ITEM_FIELDS, "copy")) - 1
    return dealt.withColumn("at", at).join(starts, group).withColumn("part", F.col("start") + F.floor(F.col("at") / most_lines) + 1)


def admission_documents(lines: DataFrame, most_lines: int = MOST_LINES) -> DataFrame:
    """Admissions of cleaned ``lines`` as documents: 16 fields, ``DiseaseInHosInfo``, ``part`` and ``parts``.

    ``DiseaseInHosInfo`` lists the nine item fields of the admission's lines in their
    order, repeated lines included. An admission with up to ``most_lines`` lines is one
    document, a larger one several, numbered from 1 to ``parts``; which lines share a
    part depends only on the lines. Dates are yyyy-MM-dd text. An admission without
    prescriptions has the one blank line that cleaned lines give it.
    """
    rows = lines.select(*PERSON_FIELDS, *ITEM_FIELDS)
    large = rows.groupBy("HosRegisterCode").agg(F.ceil(F.count(F.lit(1)) / most_lines).alias("tasks")).where("tasks > 1")
    # These are at most one in ``most_lines`` lines, so the lines of the others need no shuffle to be told apart.
    large = F.broadcast(large)
    one = F.lit(1).cast("long")
    whole = rows.join(large, "HosRegisterCode", "left_anti").withColumns({"part": one, "parts": one})
    split = _numbered(rows.join(large, "HosRegisterCode"), most_lines).select(*whole.columns)
    items = F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("DiseaseInHosInfo")
    documents = whole.unionByName(split).groupBy(*PERSON_FIELDS, "part", "parts").agg(items)
    fields = [format_date(c).alias(c) if c.endswith("Date") else F.col(c) for c in PERSON_FIELDS]
    return documents.select(*fields, "DiseaseInHosInfo", F.col("part").cast("int"), F.col("parts").cast("int"))
