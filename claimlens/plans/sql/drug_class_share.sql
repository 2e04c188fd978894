, totals AS (SELECT cohort, DT, sum(FeeSum) AS total FROM normalized GROUP BY cohort, DT),
per_class AS (
  SELECT cohort, DT, CompRatio_Type AS class, sum(FeeSum) AS fee FROM normalized
  WHERE CompRatio_Type IN ('甲类', '乙类', '丙类') GROUP BY cohort, DT, CompRatio_Type)
SELECT p.cohort AS personalType, p.DT AS year, p.class, CAST(p.fee AS DECIMAL(18, 2)) AS fee,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(p.fee AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM per_class p JOIN totals t ON t.cohort = p.cohort AND t.DT = p.DT
