SELECT
  CAST(coalesce(sum(CASE WHEN month = 1 THEN v END), 0) AS DECIMAL(18, 2)) AS m1,
  CAST(coalesce(sum(CASE WHEN month = 2 THEN v END), 0) AS DECIMAL(18, 2)) AS m2,
  CAST(coalesce(sum(CASE WHEN month = 3 THEN v END), 0) AS DECIMAL(18, 2)) AS m3,
  CAST(coalesce(sum(CASE WHEN month = 4 THEN v END), 0) AS DECIMAL(18, 2)) AS m4,
  CAST(coalesce(sum(CASE WHEN month = 5 THEN v END), 0) AS DECIMAL(18, 2)) AS m5,
  CAST(coalesce(sum(CASE WHEN month = 6 THEN v END), 0) AS DECIMAL(18, 2)) AS m6,
  CAST(coalesce(sum(CASE WHEN month = 7 THEN v END), 0) AS DECIMAL(18, 2)) AS m7,
  CAST(coalesce(sum(CASE WHEN month = 8 THEN v END), 0) AS DECIMAL(18, 2)) AS m8,
  CAST(coalesce(sum(CASE WHEN month = 9 THEN v END), 0) AS DECIMAL(18, 2)) AS m9,
  CAST(coalesce(sum(CASE WHEN month = 10 THEN v END), 0) AS DECIMAL(18, 2)) AS m10,
  CAST(coalesce(sum(CASE WHEN month = 11 THEN v END), 0) AS DECIMAL(18, 2)) AS m11,
  CAST(coalesce(sum(CASE WHEN month = 12 THEN v END), 0) AS DECIMAL(18, 2)) AS m12,
  year, class, feeType, personalType
FROM (
  SELECT cohort AS personalType, DT AS year, CompRatio_Type AS class, month, 'FeeSum' AS feeType, FeeSum AS v
  FROM normalized WHERE CompRatio_Type IN ('甲类', '乙类', '丙类')
  UNION ALL
  SELECT cohort, DT, CompRatio_Type, month, 'AllowedComp', AllowedComp
  FROM normalized WHERE CompRatio_Type IN ('甲类', '乙类', '丙类')
  UNION ALL
  SELECT cohort, DT, CompRatio_Type, month, 'UnallowedComp', UnallowedComp
  FROM normalized WHERE CompRatio_Type IN ('甲类', '乙类', '丙类'))
GROUP BY personalType, year, class, feeType
