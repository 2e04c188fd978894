SELECT PersonalCode, FamilyCode, Name, Gender, Age, CantonCode, PersonalType, CertificateCode, Brithday, Folk, DT
FROM person
