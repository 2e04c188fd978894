, hits AS (
  SELECT * FROM admissions
  WHERE Name = (SELECT Name FROM admissions GROUP BY Name ORDER BY count(*) DESC, Name LIMIT 1)
  ORDER BY InHosDate, HosRegisterCode LIMIT 20)
SELECT CertificateCode,
       arg_min(Name, (InHosDate, HosRegisterCode)) AS Name, arg_min(Age, (InHosDate, HosRegisterCode)) AS Age,
       arg_min(Sex, (InHosDate, HosRegisterCode)) AS Sex, arg_min("Desc", (InHosDate, HosRegisterCode)) AS "Desc",
       arg_min(AllName, (InHosDate, HosRegisterCode)) AS AllName, count(*) AS Times,
       list({'HosRegisterCode': HosRegisterCode, 'InHosDate': strftime(InHosDate, '%Y-%m-%d'),
             'OutHosDate': strftime(OutHosDate, '%Y-%m-%d'), 'DayInHos': DaysInHos}
            ORDER BY InHosDate, HosRegisterCode) AS Info
FROM hits GROUP BY CertificateCode
