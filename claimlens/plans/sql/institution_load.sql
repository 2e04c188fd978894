SELECT r.InstitutionCode, a.DT, count(*) AS admissions, avg(a.DaysInHos) AS mean_days,
       CAST(sum(a.TotalFee) AS DECIMAL(18, 2)) AS TotalFee, CAST(sum(a.RealComp) AS DECIMAL(18, 2)) AS RealComp
FROM admissions a JOIN reg r ON r.HosRegisterCode = a.HosRegisterCode
GROUP BY r.InstitutionCode, a.DT
