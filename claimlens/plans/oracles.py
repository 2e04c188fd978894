"""Reference SQL of the deterministic queries, for checking against DuckDB.

Each query's SQL lives in ``sql/<query>.sql`` beside the jobs and reads the raw
source tables as views under their own names. Claim queries share the CTEs of
``sql/claims_tables.sql`` (deduplicated sources, wide lines, cleaned lines and
admissions), which follow the query definitions independently of the Spark
code. The full-width to half-width character sets of name normalization are
filled in from the same rule the Spark expression uses.
"""

from __future__ import annotations

from importlib import resources

from claimlens.functions.text import _FULL_WIDTH, _HALF_WIDTH

SHARED = "claims_tables.sql"
# Queries whose SQL reads only one source table and needs no shared CTEs.
STANDALONE = {
    "stay_length_strict", "legacy_extract_fix", "regression_rmse", "index_labels", "classification_score",
    "export_disease_dictionary", "classification_features", "regression_features", "index_features",
    "ingest_extracts", "read_tolerant_extract", "profile_table",
}


def _read(name: str) -> str:
    return resources.files("claimlens.plans").joinpath("sql", name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    shared = (_read(SHARED).replace("{FULL_WIDTH}", _FULL_WIDTH.replace("'", "''"))
              .replace("{HALF_WIDTH}", _HALF_WIDTH.replace("'", "''")))
    out = {}
    for entry in sorted(resources.files("claimlens.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name == SHARED:
            continue
        name = entry.name[: -len(".sql")]
        body = entry.read_text(encoding="utf-8")
        out[name] = body if name in STANDALONE else f"{shared}\n{body}"
    return out
