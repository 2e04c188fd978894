SELECT count(*) FILTER (WHERE DT = 2017) AS c2017, count(*) FILTER (WHERE DT = 2018) AS c2018,
       count(*) FILTER (WHERE DT = 2019) AS c2019
FROM adm_n WHERE cohort = 0 AND DT IN (2017, 2018, 2019)
