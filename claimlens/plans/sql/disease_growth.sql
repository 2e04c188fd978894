SELECT DiseaseName, c2017, c2018, c2019, rate01, rate02,
       CASE WHEN avg0 = 0 THEN CASE WHEN c2018 = 0 THEN NULL ELSE sqrt(c2019 / c2018) - 1 END ELSE avg0 END
         AS averageRate,
       PersonalType
FROM (
  SELECT *, CASE WHEN c2017 = 0 THEN 0.0 ELSE c2018 / c2017 - 1 END AS rate01,
            CASE WHEN c2018 = 0 THEN 0.0 ELSE c2019 / c2018 - 1 END AS rate02,
            CASE WHEN c2017 = 0 THEN 0.0 ELSE cbrt(c2019 / c2017) - 1 END AS avg0
  FROM (
    SELECT cohort AS PersonalType, disease_norm AS DiseaseName,
           count(*) FILTER (WHERE DT = 2017) AS c2017, count(*) FILTER (WHERE DT = 2018) AS c2018,
           count(*) FILTER (WHERE DT = 2019) AS c2019
    FROM adm_n WHERE disease_norm IS NOT NULL AND DT IN (2017, 2018, 2019)
    GROUP BY cohort, disease_norm))
ORDER BY averageRate DESC NULLS LAST, DiseaseName, PersonalType
