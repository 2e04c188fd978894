SELECT ItemName AS drugName,
  CAST([round_even(coalesce(sum(CASE WHEN month = 1 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 2 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 3 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 4 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 5 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 6 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 7 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 8 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 9 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 10 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 11 THEN FeeSum END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 12 THEN FeeSum END), 0), 2)] AS DECIMAL(18, 2)[]) AS fee,
  CAST(coalesce(sum(CASE WHEN month BETWEEN 1 AND 12 THEN FeeSum END), 0) AS DECIMAL(18, 4)) AS sum,
  CompRatio_Type AS drugType, DT AS year, cohort AS personalType
FROM normalized WHERE CompRatio_Type IN ('甲类', '乙类', '丙类')
GROUP BY cohort, DT, CompRatio_Type, ItemName
ORDER BY sum DESC, drugName
