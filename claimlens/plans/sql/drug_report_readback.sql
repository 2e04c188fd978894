, dmq AS (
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
  GROUP BY drug_norm, DT, cohort, CompRatio_Type),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, drugType ORDER BY sum DESC, drugName) AS INTEGER) AS rank
  FROM dmq WHERE type = 0),
report AS (
  SELECT drugName, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, year, type, drugType, sum, rank FROM top WHERE rank <= 20
  UNION ALL
  SELECT t.drugName, coalesce(o.m1, 0) AS m1, coalesce(o.m2, 0) AS m2, coalesce(o.m3, 0) AS m3, coalesce(o.m4, 0) AS m4, coalesce(o.m5, 0) AS m5, coalesce(o.m6, 0) AS m6, coalesce(o.m7, 0) AS m7, coalesce(o.m8, 0) AS m8, coalesce(o.m9, 0) AS m9, coalesce(o.m10, 0) AS m10, coalesce(o.m11, 0) AS m11, coalesce(o.m12, 0) AS m12, t.year, 1 AS type, t.drugType, coalesce(o.sum, 0) AS sum, t.rank
  FROM top t LEFT JOIN dmq o ON o.type = 1 AND o.year = t.year AND o.drugType = t.drugType AND o.drugName = t.drugName
  WHERE t.rank <= 20)
SELECT * FROM report
