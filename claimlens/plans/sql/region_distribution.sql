SELECT CantonName,
  count(*) FILTER (WHERE DT = 2017) AS c2017, count(*) FILTER (WHERE DT = 2018) AS c2018,
  count(*) FILTER (WHERE DT = 2019) AS c2019
FROM (
  SELECT a.DT, t.CantonName FROM adm_n a
  LEFT JOIN (
    SELECT prefix, CantonName FROM (
      SELECT regexp_replace(CantonCode, '[0-9]{4}$', '') AS prefix, CantonName,
             row_number() OVER (PARTITION BY regexp_replace(CantonCode, '[0-9]{4}$', '')
                                ORDER BY CantonCode, TRY_CAST(DT AS INTEGER) DESC NULLS LAST, CantonName NULLS LAST) AS rn
      FROM canton WHERE Level = '04') WHERE rn = 1) t
    ON t.prefix = regexp_replace(a.CantonCode, '[0-9]{4}$', '')
  WHERE a.cohort = 0 AND a.DT IN (2017, 2018, 2019))
GROUP BY CantonName ORDER BY c2019 DESC, CantonName NULLS LAST
