SELECT HosRegisterCode, drug_norm AS drugName, CAST(sum(CAST(trunc("Count") AS BIGINT)) AS BIGINT) AS quantity
FROM normalized WHERE DrugName <> '0' GROUP BY HosRegisterCode, drug_norm
