SELECT drug_norm AS drugName,
  CAST(coalesce(sum(CASE WHEN month = 1 THEN q END), 0) AS BIGINT) AS m1,
  CAST(coalesce(sum(CASE WHEN month = 2 THEN q END), 0) AS BIGINT) AS m2,
  CAST(coalesce(sum(CASE WHEN month = 3 THEN q END), 0) AS BIGINT) AS m3,
  CAST(coalesce(sum(CASE WHEN month = 4 THEN q END), 0) AS BIGINT) AS m4,
  CAST(coalesce(sum(CASE WHEN month = 5 THEN q END), 0) AS BIGINT) AS m5,
  CAST(coalesce(sum(CASE WHEN month = 6 THEN q END), 0) AS BIGINT) AS m6,
  CAST(coalesce(sum(CASE WHEN month = 7 THEN q END), 0) AS BIGINT) AS m7,
  CAST(coalesce(sum(CASE WHEN month = 8 THEN q END), 0) AS BIGINT) AS m8,
  CAST(coalesce(sum(CASE WHEN month = 9 THEN q END), 0) AS BIGINT) AS m9,
  CAST(coalesce(sum(CASE WHEN month = 10 THEN q END), 0) AS BIGINT) AS m10,
  CAST(coalesce(sum(CASE WHEN month = 11 THEN q END), 0) AS BIGINT) AS m11,
  CAST(coalesce(sum(CASE WHEN month = 12 THEN q END), 0) AS BIGINT) AS m12,
  DT AS year, cohort AS type, CompRatio_Type AS drugType,
  CAST(coalesce(sum(CASE WHEN month BETWEEN 1 AND 12 THEN q END), 0) AS BIGINT) AS sum
FROM (SELECT *, greatest(CAST(trunc("Count") AS BIGINT), 0) AS q FROM normalized)
WHERE drug_norm <> '0'
GROUP BY drug_norm, DT, cohort, CompRatio_Type
