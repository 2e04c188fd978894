SELECT g.personalType, g.year, b.band,
       ['0-9','10-19','20-29','30-39','40-49','50-59','60-69','70-79','80-89','90以上'][b.band + 1] AS label,
       -coalesce(c.male, 0) AS male, coalesce(c.female, 0) AS female
FROM (SELECT DISTINCT cohort AS personalType, DT AS year FROM adm_n WHERE Sex IN ('男', '女')) g
CROSS JOIN (SELECT CAST(range AS INTEGER) AS band FROM range(10)) b
LEFT JOIN (SELECT cohort, DT, band, count(*) FILTER (WHERE Sex = '男') AS male,
                  count(*) FILTER (WHERE Sex = '女') AS female
           FROM adm_n WHERE Sex IN ('男', '女') GROUP BY cohort, DT, band) c
  ON c.cohort = g.personalType AND c.DT = g.year AND c.band = b.band
