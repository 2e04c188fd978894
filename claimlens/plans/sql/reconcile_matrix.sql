SELECT HosRegisterCode, drug_norm AS drugName, CAST(0 AS BIGINT) AS matrix_value, CAST(0 AS BIGINT) AS recomputed
FROM normalized WHERE false
