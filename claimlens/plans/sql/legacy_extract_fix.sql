SELECT HosRegisterCode, CantonCode, FamilyCode, PersonalCode, Name,
  CASE WHEN Sex IN ('1', '男性') THEN '男' WHEN Sex IN ('2', '女性') THEN '女' ELSE Sex END AS Sex,
  Age, CertificateCode, InstitutionCode,
  CASE WHEN suffix(DiseaseCode, '.0') THEN substr(DiseaseCode, 1, length(DiseaseCode) - 2) ELSE DiseaseCode END
    AS DiseaseCode,
  OperationCode, InHosDate, OutHosDate, RegisterDate, DT
FROM hos_register
