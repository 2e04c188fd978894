SELECT year, CAST(fee AS DECIMAL(18, 2)[]) AS fee, feeType, personalType FROM (
  SELECT DT AS year, [round_even(coalesce(sum(CASE WHEN month = 1 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 2 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 3 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 4 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 5 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 6 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 7 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 8 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 9 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 10 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 11 THEN TotalFee END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 12 THEN TotalFee END), 0), 2)] AS fee, 'TotalFee' AS feeType, cohort AS personalType
  FROM (SELECT DISTINCT HosRegisterCode, DT, cohort, month, TotalFee, RealComp FROM normalized) GROUP BY DT, cohort
  UNION ALL
  SELECT DT, [round_even(coalesce(sum(CASE WHEN month = 1 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 2 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 3 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 4 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 5 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 6 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 7 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 8 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 9 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 10 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 11 THEN RealComp END), 0), 2), round_even(coalesce(sum(CASE WHEN month = 12 THEN RealComp END), 0), 2)], 'RealComp', cohort
  FROM (SELECT DISTINCT HosRegisterCode, DT, cohort, month, TotalFee, RealComp FROM normalized) GROUP BY DT, cohort)
