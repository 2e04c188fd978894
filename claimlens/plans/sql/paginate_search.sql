SELECT * FROM (
  SELECT CertificateCode, "Desc", AllName, Name, Age, Sex, HosRegisterCode, OutHosDate, InHosDate, DaysInHos,
         TotalFee, CAST(row_number() OVER (ORDER BY InHosDate, HosRegisterCode) AS INTEGER) AS "row"
  FROM admissions
  WHERE Name = (SELECT Name FROM admissions GROUP BY Name ORDER BY count(*) DESC, Name LIMIT 1))
WHERE "row" <= 20
