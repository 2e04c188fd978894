, settled AS (
  SELECT HosRegisterCode, coalesce(TRY_CAST(TotalFee AS DECIMAL(18, 4)), 0) AS TotalFee,
    CAST(coalesce(TRY_CAST(RealComp AS DECIMAL(18, 4)), 0) + coalesce(TRY_CAST(SelfPay AS DECIMAL(18, 4)), 0) AS DECIMAL(18, 4)) AS PaidFee
  FROM cost WHERE HosRegisterCode IS NOT NULL),
detail AS (
  SELECT HosRegisterCode, CAST(sum(coalesce(TRY_CAST(FeeSum AS DECIMAL(18, 4)), 0)) AS DECIMAL(18, 4)) AS LineFee
  FROM (SELECT DISTINCT * FROM prescription_detail) WHERE HosRegisterCode IS NOT NULL GROUP BY ALL),
codes AS (
  SELECT HosRegisterCode FROM reg WHERE HosRegisterCode IS NOT NULL
  UNION SELECT HosRegisterCode FROM settled UNION SELECT HosRegisterCode FROM detail)
SELECT c.HosRegisterCode, r.HosRegisterCode IS NOT NULL AS registered, s.HosRegisterCode IS NOT NULL AS settled,
  s.TotalFee, s.PaidFee, d.LineFee
FROM codes c LEFT JOIN reg r USING (HosRegisterCode) LEFT JOIN settled s USING (HosRegisterCode)
LEFT JOIN detail d USING (HosRegisterCode)
WHERE r.HosRegisterCode IS NULL OR s.HosRegisterCode IS NULL OR d.HosRegisterCode IS NULL
   OR s.TotalFee <> s.PaidFee OR s.TotalFee <> d.LineFee
