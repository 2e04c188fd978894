, town AS (
  SELECT prefix, CantonName FROM (
    SELECT regexp_replace(CantonCode, '[0-9]{4}$', '') AS prefix, CantonName,
      row_number() OVER (PARTITION BY regexp_replace(CantonCode, '[0-9]{4}$', '')
                         ORDER BY CantonCode, TRY_CAST(DT AS INTEGER) DESC NULLS LAST, CantonName NULLS LAST) AS rn
    FROM canton WHERE Level = '04') WHERE rn = 1)
SELECT t.CantonName, n.DT AS year,
  CASE WHEN Age >= 90 THEN '90以上' WHEN Age >= 0 THEN (Age // 10 * 10) || '-' || (Age // 10 * 10 + 9) END AS label,
  count(DISTINCT HosRegisterCode) AS admissions,
  CAST(coalesce(sum(FeeSum) FILTER (WHERE CompRatio_Type = '甲类'), 0) AS DECIMAL(18, 4)) AS feeA,
  CAST(coalesce(sum(FeeSum) FILTER (WHERE CompRatio_Type = '乙类'), 0) AS DECIMAL(18, 4)) AS feeB,
  CAST(coalesce(sum(FeeSum) FILTER (WHERE CompRatio_Type = '丙类'), 0) AS DECIMAL(18, 4)) AS feeC
FROM normalized n LEFT JOIN town t ON t.prefix = regexp_replace(n.CantonCode, '[0-9]{4}$', '')
WHERE cohort = 0 AND n.DT IN (2017, 2018, 2019)
GROUP BY ALL
