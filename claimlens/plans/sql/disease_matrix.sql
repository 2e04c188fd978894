SELECT HosRegisterCode, DiseaseName, CAST(1 AS BIGINT) AS value
FROM admissions WHERE DiseaseName IS NOT NULL AND DiseaseName <> '0'
