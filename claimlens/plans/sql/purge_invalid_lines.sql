SELECT * FROM lines WHERE NOT (DiseaseCode = '66666' OR DaysInHos < 0)
