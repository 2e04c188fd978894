SELECT HosRegisterCode, Name, Sex, Age, CertificateCode, DiseaseCode, InHosDate, OutHosDate, RegisterDate, DT,
       TotalFee, RealComp, SelfPay, CantonCode, PersonalType, AllName, "Desc", DaysInHos, DiseaseName
FROM admissions
