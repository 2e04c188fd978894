"""claimlens: hospital-insurance claims analytics on Apache Spark.

The package turns raw claim extracts into typed prescription-line and admission
tables, then reports on spending, drug use, diseases, age and region per patient
cohort. Every operator is a function from DataFrames to a DataFrame (or a Column
expression), so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
