"""Source tables of the claims warehouse and how to read them.

Every claim column arrives as text, exactly as in the tab-separated source
extracts; types are converted once, during cleaning. Codes keep leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names of each raw source table, in extract order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "canton": ["CantonCode", "CantonName", "ZoneCode", "UpperCode", "Level", "AllName", "DT"],
    "code_dictionary": ["Type", "Code", "Desc", "DT"],
    "disease_dict": ["DiseaseCode", "DiseaseName"],
    "drug_catalog": [
        "DrugCode", "DrugName", "DrugBrevityCode", "OtherName", "DosageTypeCode", "DrugType",
        "DrugCatalog", "Usage", "Memo", "CatalogClass", "CompRatio", "CompRatio_Type",
        "UseDrugClass", "RelativeCode", "ItemCode", "Country",
    ],
    "treat_item": [
        "ItemCode_Vc", "DrugName", "ItemBrevityCode", "ItemType", "CompRatio", "CompRatio_Type",
        "ItemCode",
    ],
    "personal_record": [
        "PersonalCode", "FamilyCode", "Name", "Gender", "Age", "CantonCode", "PersonalType",
        "CertificateCode", "Brithday", "Folk", "DT",
    ],
    "hos_register": [
        "HosRegisterCode", "CantonCode", "FamilyCode", "PersonalCode", "Name", "Sex", "Age",
        "CertificateCode", "InstitutionCode", "DiseaseCode", "OperationCode", "InHosDate",
        "OutHosDate", "RegisterDate", "DT",
    ],
    "prescription_detail": [
        "HosRegisterCode", "PrescriptionCode", "ItemIndex", "ItemCode", "ItemName", "ItemType",
        "DrugCatalog", "Count", "FeeSum", "AllowedComp", "UnallowedComp", "CompRatio", "DT",
    ],
    "hos_cost": [
        "HosRegisterCode", "TotalFee", "RealComp", "SelfPay", "SettlementDate", "Ecbc", "Zfdbbz",
        "Mzbcje", "DT",
    ],
}

# Delivered extract files are named <source>_<yyyymm>_<nnn>.txt; the source
# name selects the column list.
EXTRACT_SOURCES: dict[str, str] = {
    "Comp_HosRegister": "hos_register",
    "Comp_HosCostMain": "hos_cost",
    "Comp_HosPrescriptionDetail": "prescription_detail",
    "Join_PersonalRecord": "personal_record",
    "Join_Canton": "canton",
    "CFG_DrugCatalog": "drug_catalog",
    "CFG_DiagnoseTreatItem": "treat_item",
    "Global_DataDictionary": "code_dictionary",
}

CLAIM_TABLES = [
    "hos_register", "hos_cost", "personal_record", "canton", "code_dictionary",
    "prescription_detail", "drug_catalog", "treat_item",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table stored as Parquet under ``data_dir``, optionally projected."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class ClaimSources:
    """The raw claim tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_COLUMNS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
