SELECT HosRegisterCode, DiseaseCode, CASE WHEN Sex = '男' THEN 1 ELSE 2 END AS Sex, Age,
       CAST(TotalFee AS DOUBLE) AS TotalFee
FROM admissions WHERE Sex IN ('男', '女')
