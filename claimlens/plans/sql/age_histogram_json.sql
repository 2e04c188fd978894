, counts AS (
  SELECT cohort AS personalType, DT AS year, Sex AS sex, band, count(*) AS n
  FROM adm_n WHERE Sex IN ('男', '女') AND band IS NOT NULL GROUP BY cohort, DT, Sex, band),
cells AS (
  SELECT g.personalType, g.year, s.sex, b.band, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT cohort AS personalType, DT AS year FROM adm_n WHERE Sex IN ('男', '女')) g
  CROSS JOIN (SELECT '男' AS sex UNION ALL SELECT '女') s
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS band FROM range(10)) b
  LEFT JOIN counts c ON c.personalType = g.personalType AND c.year = g.year AND c.sex = s.sex AND c.band = b.band)
SELECT personalType, year, sex, '{"data":[' || string_agg(CAST(n AS VARCHAR), ',' ORDER BY band) || ']}' AS data
FROM cells GROUP BY personalType, year, sex
