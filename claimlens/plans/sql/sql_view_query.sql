SELECT DISTINCT CertificateCode, "Desc", AllName, Name, Age, Sex, HosRegisterCode
FROM lines
WHERE Name = (SELECT Name FROM admissions GROUP BY Name ORDER BY count(*) DESC, Name LIMIT 1)
