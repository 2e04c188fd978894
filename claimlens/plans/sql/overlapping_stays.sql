, stays AS (SELECT DISTINCT CertificateCode, HosRegisterCode, InHosDate, OutHosDate FROM admissions WHERE CertificateCode <> '0')
SELECT a.CertificateCode, a.HosRegisterCode, b.HosRegisterCode AS OtherCode,
       CAST(date_diff('day', b.InHosDate, least(a.OutHosDate, b.OutHosDate)) AS INTEGER) AS nights
FROM stays a JOIN stays b ON a.CertificateCode = b.CertificateCode
  AND (a.InHosDate, a.HosRegisterCode) < (b.InHosDate, b.HosRegisterCode)
WHERE least(a.OutHosDate, b.OutHosDate) > b.InHosDate
