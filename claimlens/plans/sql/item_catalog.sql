SELECT ItemCode, DrugName, CompRatio_Type FROM drug_catalog
UNION ALL SELECT ItemCode, DrugName, CompRatio_Type FROM treat_item
