WITH counts AS (
  SELECT 'canton' AS table_name, count(*) AS row_count FROM canton
  UNION ALL SELECT 'code_dictionary' AS table_name, count(*) AS row_count FROM code_dictionary
  UNION ALL SELECT 'disease_dict' AS table_name, count(*) AS row_count FROM disease_dict
  UNION ALL SELECT 'drug_catalog' AS table_name, count(*) AS row_count FROM drug_catalog
  UNION ALL SELECT 'treat_item' AS table_name, count(*) AS row_count FROM treat_item
  UNION ALL SELECT 'personal_record' AS table_name, count(*) AS row_count FROM personal_record
  UNION ALL SELECT 'hos_register' AS table_name, count(*) AS row_count FROM hos_register
  UNION ALL SELECT 'prescription_detail' AS table_name, count(*) AS row_count FROM prescription_detail
  UNION ALL SELECT 'hos_cost' AS table_name, count(*) AS row_count FROM hos_cost
  UNION ALL SELECT 'extract_lines' AS table_name, count(*) AS row_count FROM extract_lines
  UNION ALL SELECT 'hourly_usage' AS table_name, count(*) AS row_count FROM hourly_usage
  UNION ALL SELECT 'flower_samples' AS table_name, count(*) AS row_count FROM flower_samples)
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       n.row_count
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name
WHERE c.table_name IN ('canton', 'code_dictionary', 'disease_dict', 'drug_catalog', 'treat_item', 'personal_record', 'hos_register', 'prescription_detail', 'hos_cost', 'extract_lines', 'hourly_usage', 'flower_samples')
ORDER BY c.table_name, position
