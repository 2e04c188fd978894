SELECT DISTINCT DiseaseName FROM admissions WHERE DiseaseName IS NOT NULL AND DiseaseName <> '0'
