SELECT drug_norm AS drugName,
  coalesce(sum(CASE WHEN DT = 2017 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS fee_2017,
  coalesce(sum(CASE WHEN DT = 2018 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS fee_2018,
  coalesce(sum(CASE WHEN DT = 2019 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS fee_2019
FROM normalized WHERE cohort = 0 AND DrugName <> '0' AND DT IN (2017, 2018, 2019)
GROUP BY drug_norm ORDER BY fee_2019 DESC, drugName
