SELECT CertificateCode, "Desc", AllName, Name, Age, Sex, HosRegisterCode, OutHosDate, InHosDate, DaysInHos, TotalFee
FROM admissions
WHERE Name = (SELECT Name FROM admissions GROUP BY Name ORDER BY count(*) DESC, Name LIMIT 1)
