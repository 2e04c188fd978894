SELECT DT AS year, Sex,
  count(*) FILTER (WHERE band = 9) AS A, count(*) FILTER (WHERE band = 8) AS B,
  count(*) FILTER (WHERE band = 7) AS C, count(*) FILTER (WHERE band = 6) AS D,
  count(*) FILTER (WHERE band = 5) AS E, count(*) FILTER (WHERE band = 4) AS F,
  count(*) FILTER (WHERE band = 3) AS G, count(*) FILTER (WHERE band = 2) AS H,
  count(*) FILTER (WHERE band = 1) AS I, count(*) FILTER (WHERE band = 0) AS J
FROM adm_n WHERE cohort = 0 GROUP BY DT, Sex
