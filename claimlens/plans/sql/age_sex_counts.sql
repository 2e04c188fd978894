SELECT cohort AS personalType, DT AS year, Age AS age,
       count(*) FILTER (WHERE Sex = '男') AS male, count(*) FILTER (WHERE Sex = '女') AS female
FROM adm_n WHERE Sex IN ('男', '女') GROUP BY cohort, DT, Age
