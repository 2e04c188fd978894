, groups AS (SELECT DISTINCT DT, Sex, cohort AS PersonalType FROM adm_n WHERE Sex IN ('男', '女')),
per_disease AS (
  SELECT DT, Sex, cohort AS PersonalType, band, disease_norm AS name, CAST(count(*) AS BIGINT) AS value
  FROM adm_n WHERE Sex IN ('男', '女') AND disease_norm IS NOT NULL AND band IS NOT NULL
  GROUP BY DT, Sex, cohort, band, disease_norm),
lists AS (
  SELECT DT, Sex, PersonalType, band, list(name ORDER BY value DESC, name) AS names,
         list({'name': name, 'value': value} ORDER BY value DESC, name) AS pairs
  FROM per_disease GROUP BY DT, Sex, PersonalType, band),
ranked AS (
  SELECT g.DT, g.Sex, g.PersonalType, ['0-9','10-19','20-29','30-39','40-49','50-59','60-69','70-79','80-89','90以上'][b.band + 1] AS age,
         coalesce(l.names, CAST([] AS VARCHAR[])) AS DiseaseList,
         coalesce(l.pairs, CAST([] AS STRUCT(name VARCHAR, value BIGINT)[])) AS DiseaseNumList
  FROM groups g CROSS JOIN (SELECT CAST(range AS INTEGER) AS band FROM range(10)) b
  LEFT JOIN lists l ON l.DT = g.DT AND l.Sex = g.Sex AND l.PersonalType = g.PersonalType AND l.band = b.band)
SELECT * FROM ranked
