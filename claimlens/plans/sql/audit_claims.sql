SELECT
  count(*) FILTER (WHERE OutHosDate IS NULL) AS null_discharge,
  count(*) FILTER (WHERE OutHosDate IS NOT NULL AND (stay IS NULL OR stay < 0)) AS bad_stay,
  count(*) FILTER (WHERE substr(DiseaseCode, 1, 5) = '66666') AS code_66666,
  count(*) FILTER (WHERE regexp_full_match(CertificateCode, '[0-9]{17}[0-9Xx]') AND TRY_CAST(DT AS INTEGER) IS NOT NULL
    AND (age_i IS NULL OR age_i <> TRY_CAST(DT AS INTEGER) - CAST(substr(CertificateCode, 7, 4) AS INTEGER)))
    AS age_mismatch
FROM (
  SELECT *, date_diff('day', CAST(try_strptime(substr(InHosDate, 1, 10), '%Y-%m-%d') AS DATE),
                      CAST(try_strptime(substr(OutHosDate, 1, 10), '%Y-%m-%d') AS DATE)) AS stay,
         CAST(trunc(TRY_CAST(Age AS DECIMAL(38, 8))) AS INTEGER) AS age_i
  FROM (SELECT DISTINCT HosRegisterCode, Name, Sex, Age, CertificateCode, DiseaseCode, InHosDate, OutHosDate,
               RegisterDate, DT FROM wide))
