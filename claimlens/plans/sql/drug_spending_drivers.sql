, yearly AS (
  SELECT n.drugName, y.year,
    coalesce(sum(CAST(trunc(l."Count") AS BIGINT)), 0)::BIGINT AS quantity,
    coalesce(sum(CAST(trunc(l.FeeSum) AS BIGINT)), 0)::BIGINT AS fee
  FROM (SELECT DISTINCT drug_norm AS drugName FROM normalized
        WHERE cohort = 0 AND DrugName <> '0' AND DT IN (2017, 2018, 2019)) n
  CROSS JOIN (VALUES (2017), (2018), (2019)) y(year)
  LEFT JOIN (SELECT * FROM normalized WHERE cohort = 0 AND DrugName <> '0') l ON l.drug_norm = n.drugName AND l.DT = y.year
  GROUP BY ALL),
priced AS (SELECT *, CASE WHEN quantity > 0 THEN fee / quantity END AS unitPrice FROM yearly)
SELECT p.drugName, p.year, p.quantity, p.fee, p.unitPrice,
  CASE WHEN p.unitPrice IS NOT NULL THEN (p.quantity - b.quantity) * b.unitPrice END AS quantityEffect,
  (p.unitPrice - b.unitPrice) * p.quantity AS priceEffect
FROM priced p LEFT JOIN priced b ON b.drugName = p.drugName AND b.year = p.year - 1
