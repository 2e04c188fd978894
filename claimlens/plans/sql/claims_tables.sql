-- Shared CTEs: raw sources -> deduplicated inputs -> wide lines -> cleaned lines -> admissions.
-- {FULL_WIDTH} and {HALF_WIDTH} are the full-width and ASCII character sets of name normalization.
WITH
reg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HosRegisterCode ORDER BY
      CantonCode NULLS LAST, FamilyCode NULLS LAST, PersonalCode NULLS LAST, Name NULLS LAST, Sex NULLS LAST,
      Age NULLS LAST, CertificateCode NULLS LAST, InstitutionCode NULLS LAST, DiseaseCode NULLS LAST,
      OperationCode NULLS LAST, InHosDate NULLS LAST, OutHosDate NULLS LAST, RegisterDate NULLS LAST,
      DT NULLS LAST) AS rn
    FROM hos_register) WHERE rn = 1),
cost AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HosRegisterCode ORDER BY
      try_strptime(SettlementDate, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
      TotalFee NULLS LAST, RealComp NULLS LAST, SelfPay NULLS LAST, SettlementDate NULLS LAST, Ecbc NULLS LAST,
      Zfdbbz NULLS LAST, Mzbcje NULLS LAST, DT NULLS LAST) AS rn
    FROM hos_cost) WHERE rn = 1),
person AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CertificateCode ORDER BY
      TRY_CAST(DT AS INTEGER) DESC NULLS LAST, PersonalCode NULLS LAST, FamilyCode NULLS LAST, Name NULLS LAST,
      Gender NULLS LAST, Age NULLS LAST, CantonCode NULLS LAST, PersonalType NULLS LAST, Brithday NULLS LAST,
      Folk NULLS LAST, DT NULLS LAST) AS rn
    FROM personal_record WHERE CertificateCode IS NOT NULL) WHERE rn = 1),
area AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CantonCode ORDER BY
      TRY_CAST(DT AS INTEGER) DESC NULLS LAST, CantonName NULLS LAST, ZoneCode NULLS LAST, UpperCode NULLS LAST,
      Level NULLS LAST, AllName NULLS LAST, DT NULLS LAST) AS rn
    FROM canton) WHERE rn = 1),
dict AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "Type", Code ORDER BY
      TRY_CAST(DT AS INTEGER) DESC NULLS LAST, "Desc" NULLS LAST, DT NULLS LAST) AS rn
    FROM code_dictionary) WHERE rn = 1),
item AS (
  SELECT ItemCode, DrugName, CompRatio_Type FROM (
    SELECT *, row_number() OVER (PARTITION BY ItemCode ORDER BY src, DrugName NULLS LAST,
      CompRatio_Type NULLS LAST) AS rn
    FROM (SELECT ItemCode, DrugName, CompRatio_Type, 0 AS src FROM drug_catalog
          UNION ALL SELECT ItemCode, DrugName, CompRatio_Type, 1 AS src FROM treat_item)) WHERE rn = 1),
adm_raw AS (
  SELECT r.HosRegisterCode, r.Name, r.Sex, r.Age, r.CertificateCode, r.DiseaseCode, r.InHosDate, r.OutHosDate,
         r.RegisterDate, r.DT, c.TotalFee, c.RealComp, c.SelfPay, p.CantonCode, p.PersonalType, a.AllName,
         d."Desc" AS "Desc"
  FROM reg r
  LEFT JOIN cost c ON c.HosRegisterCode = r.HosRegisterCode
  LEFT JOIN person p ON p.CertificateCode = r.CertificateCode
  LEFT JOIN area a ON a.CantonCode = p.CantonCode
  LEFT JOIN dict d ON d."Type" = 'U103-01' AND d.Code = p.PersonalType),
line_raw AS (
  SELECT l.HosRegisterCode, l.ItemCode, l.ItemName, l.ItemType, l.DrugCatalog, l."Count", l.FeeSum,
         l.AllowedComp, l.UnallowedComp, l.CompRatio, t."Desc" AS ItemType_Name, e."Desc" AS Expense_Type_Name,
         i.DrugName, i.CompRatio_Type
  FROM prescription_detail l
  LEFT JOIN dict t ON t."Type" = 'U609-02' AND t.Code = l.ItemType
  LEFT JOIN dict e ON e."Type" = 'U608-04' AND e.Code = l.DrugCatalog
  LEFT JOIN item i ON i.ItemCode = l.ItemCode),
wide AS (
  SELECT a.*, l.ItemCode, l.ItemName, l.ItemType, l.DrugCatalog, l."Count", l.FeeSum, l.AllowedComp,
         l.UnallowedComp, l.CompRatio, l.ItemType_Name, l.Expense_Type_Name, l.DrugName, l.CompRatio_Type
  FROM adm_raw a LEFT JOIN line_raw l ON l.HosRegisterCode = a.HosRegisterCode),
dated AS (
  SELECT *, CAST(try_strptime(substr(InHosDate, 1, 10), '%Y-%m-%d') AS DATE) AS in_d,
         CAST(try_strptime(substr(OutHosDate, 1, 10), '%Y-%m-%d') AS DATE) AS out_d,
         CAST(trunc(TRY_CAST(DT AS DECIMAL(38, 8))) AS INTEGER) AS dt_i
  FROM wide WHERE OutHosDate IS NOT NULL AND DiseaseCode IS NOT NULL),
lines AS (
  SELECT HosRegisterCode,
    coalesce(Name, '0') AS Name,
    coalesce(CASE WHEN Sex IN ('1', '男性') THEN '男' WHEN Sex IN ('2', '女性') THEN '女' ELSE Sex END, '0') AS Sex,
    coalesce(CASE WHEN regexp_full_match(CertificateCode, '[0-9]{17}[0-9Xx]') AND dt_i IS NOT NULL
                  THEN dt_i - CAST(substr(CertificateCode, 7, 4) AS INTEGER)
                  ELSE CAST(trunc(TRY_CAST(Age AS DECIMAL(38, 8))) AS INTEGER) END, 0) AS Age,
    coalesce(CertificateCode, '0') AS CertificateCode,
    substr(DiseaseCode, 1, 5) AS DiseaseCode,
    in_d AS InHosDate, out_d AS OutHosDate,
    coalesce(RegisterDate, '0') AS RegisterDate,
    coalesce(dt_i, 0) AS DT,
    coalesce(TRY_CAST(TotalFee AS DECIMAL(18, 4)), 0) AS TotalFee,
    coalesce(TRY_CAST(RealComp AS DECIMAL(18, 4)), 0) AS RealComp,
    coalesce(TRY_CAST(SelfPay AS DECIMAL(18, 4)), 0) AS SelfPay,
    coalesce(CantonCode, '0') AS CantonCode, coalesce(PersonalType, '0') AS PersonalType,
    coalesce(AllName, '0') AS AllName, coalesce("Desc", '0') AS "Desc",
    coalesce(ItemCode, '0') AS ItemCode, coalesce(ItemName, '0') AS ItemName, coalesce(ItemType, '0') AS ItemType,
    coalesce(DrugCatalog, '0') AS DrugCatalog,
    coalesce(TRY_CAST("Count" AS DECIMAL(18, 4)), 0) AS "Count",
    coalesce(TRY_CAST(FeeSum AS DECIMAL(18, 4)), 0) AS FeeSum,
    coalesce(TRY_CAST(AllowedComp AS DECIMAL(18, 4)), 0) AS AllowedComp,
    coalesce(TRY_CAST(UnallowedComp AS DECIMAL(18, 4)), 0) AS UnallowedComp,
    coalesce(TRY_CAST(CompRatio AS DECIMAL(18, 4)), 0) AS CompRatio,
    coalesce(ItemType_Name, '0') AS ItemType_Name, coalesce(Expense_Type_Name, '0') AS Expense_Type_Name,
    coalesce(DrugName, '0') AS DrugName, coalesce(CompRatio_Type, '0') AS CompRatio_Type,
    CAST(date_diff('day', in_d, out_d) AS INTEGER) AS DaysInHos
  FROM dated WHERE date_diff('day', in_d, out_d) >= 0),
admissions AS (
  SELECT a.*, dd.DiseaseName FROM (
    SELECT DISTINCT HosRegisterCode, Name, Sex, Age, CertificateCode, DiseaseCode, InHosDate, OutHosDate,
           RegisterDate, DT, TotalFee, RealComp, SelfPay, CantonCode, PersonalType, AllName, "Desc", DaysInHos
    FROM lines) a
  LEFT JOIN disease_dict dd ON dd.DiseaseCode = a.DiseaseCode),
normalized AS (
  SELECT *, CASE WHEN PersonalType = '17' THEN 0 ELSE 1 END AS cohort,
         CASE WHEN substr(RegisterDate, 6, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
              THEN CAST(substr(RegisterDate, 6, 2) AS INTEGER) END AS month,
         replace(regexp_replace(translate(DrugName, '{FULL_WIDTH}', '{HALF_WIDTH}'), '(?s)\(.*\)', ''), ' ', '')
           AS drug_norm
  FROM lines),
adm_n AS (
  SELECT *, CASE WHEN PersonalType = '17' THEN 0 ELSE 1 END AS cohort,
         CASE WHEN substr(RegisterDate, 6, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
              THEN CAST(substr(RegisterDate, 6, 2) AS INTEGER) END AS month,
         CASE WHEN Age >= 0 THEN least(Age // 10, 9) END AS band,
         CASE WHEN DiseaseName IS NOT NULL AND DiseaseName <> '0' THEN
           replace(regexp_replace(translate(DiseaseName, '{FULL_WIDTH}', '{HALF_WIDTH}'), '(?s)\(.*\)', ''), ' ', '')
         END AS disease_norm
  FROM admissions)
