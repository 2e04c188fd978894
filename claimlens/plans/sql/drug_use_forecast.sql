, used AS (
  SELECT drug_norm AS drugName, DT, CASE WHEN month IS NOT NULL THEN greatest(CAST(trunc("Count") AS BIGINT), 0) ELSE 0 END AS q
  FROM normalized WHERE drug_norm <> '0' AND cohort = 0 AND DT BETWEEN 2017 AND 2019),
yearly AS (
  SELECT drugName, CAST(coalesce(sum(q) FILTER (WHERE DT = 2017), 0) AS BIGINT) AS a,
         CAST(coalesce(sum(q) FILTER (WHERE DT = 2018), 0) AS BIGINT) AS b,
         CAST(coalesce(sum(q) FILTER (WHERE DT = 2019), 0) AS BIGINT) AS c
  FROM used GROUP BY drugName),
totals AS (SELECT CAST(sum(a) AS DOUBLE) AS ta, CAST(sum(b) AS DOUBLE) AS tb, CAST(sum(c) AS DOUBLE) AS tc FROM yearly)
SELECT drugName, b AS quantity_2018, c AS quantity_2019,
       CASE WHEN ta > 0 THEN (a * (tb / ta) + b) / 2 ELSE b END AS backtest,
       CASE WHEN tb > 0 THEN (b * (tc / tb) + c) / 2 ELSE c END AS forecast
FROM yearly, totals
