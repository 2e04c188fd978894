SELECT CAST(row_number() OVER (ORDER BY fee_2019 DESC, drugName) AS INTEGER) AS rank, drugName,
       [fee_2017, fee_2018, fee_2019] AS drugFee
FROM (
  SELECT drug_norm AS drugName,
    CAST(coalesce(sum(CASE WHEN DT = 2017 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS BIGINT) AS fee_2017,
    CAST(coalesce(sum(CASE WHEN DT = 2018 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS BIGINT) AS fee_2018,
    CAST(coalesce(sum(CASE WHEN DT = 2019 THEN CAST(trunc(FeeSum) AS BIGINT) END), 0) AS BIGINT) AS fee_2019
  FROM normalized WHERE cohort = 0 AND DrugName <> '0' AND DT IN (2017, 2018, 2019)
  GROUP BY drug_norm)
ORDER BY fee_2019 DESC, drugName LIMIT 20
