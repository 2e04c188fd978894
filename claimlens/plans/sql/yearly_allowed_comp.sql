SELECT DT, CAST(sum(AllowedComp) AS DECIMAL(18, 2)) AS AllowedComp
FROM normalized WHERE cohort = 0 GROUP BY DT ORDER BY DT DESC
