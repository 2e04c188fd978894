SELECT DT, CAST(sum(RealComp) AS DECIMAL(18, 2)) AS Fee
FROM (SELECT DISTINCT HosRegisterCode, DT, RealComp FROM lines)
GROUP BY DT ORDER BY DT DESC
