, fees AS (
  SELECT HosRegisterCode, DiseaseCode, CAST(coalesce(sum(FeeSum) FILTER (WHERE DrugName <> '0'), 0) AS DECIMAL(18, 4)) AS drugFee
  FROM lines WHERE DiseaseCode <> '66666' GROUP BY ALL),
limits AS (
  SELECT DiseaseCode, quantile_disc(drugFee, 0.25) AS q1, quantile_disc(drugFee, 0.75) AS q3, count(*) AS peers
  FROM fees GROUP BY ALL)
SELECT HosRegisterCode, DiseaseCode, drugFee, q1, q3, CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(20, 5)) AS upperLimit, peers
FROM fees JOIN limits USING (DiseaseCode) WHERE drugFee > q3 + 1.5 * (q3 - q1)
