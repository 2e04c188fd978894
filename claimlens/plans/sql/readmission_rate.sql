, ordered AS (
  SELECT *, lead(InHosDate) OVER (PARTITION BY CertificateCode ORDER BY InHosDate, HosRegisterCode) AS next_in
  FROM adm_n WHERE CertificateCode <> '0')
SELECT cohort AS PersonalType, DT, count(*) AS admissions,
       count(*) FILTER (WHERE next_in IS NOT NULL AND date_diff('day', OutHosDate, next_in) BETWEEN 0 AND 30)
         AS readmitted,
       count(*) FILTER (WHERE next_in IS NOT NULL AND date_diff('day', OutHosDate, next_in) BETWEEN 0 AND 30)
         / count(*) AS rate
FROM ordered GROUP BY cohort, DT
