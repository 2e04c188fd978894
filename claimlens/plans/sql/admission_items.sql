SELECT HosRegisterCode, ItemName, Expense_Type_Name, DrugName, CompRatio_Type,
       CAST(trunc("Count") AS INTEGER) AS "Count", CAST(FeeSum AS DOUBLE) AS FeeSum,
       CAST(UnallowedComp AS DOUBLE) AS UnallowedComp
FROM lines WHERE HosRegisterCode = (SELECT min(HosRegisterCode) FROM lines)
