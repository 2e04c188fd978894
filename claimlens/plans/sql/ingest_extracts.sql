WITH dedup AS (
  SELECT source_file, line_no, any_value(line) AS line FROM extract_lines GROUP BY source_file, line_no),
prepared AS (
  SELECT source_file, line_no, regexp_extract(source_file, '^(.*?)_[0-9]', 1) AS table_name,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM dedup),
split AS (
  SELECT source_file, line_no, table_name, string_split(line, chr(9)) AS raw, CASE table_name WHEN 'Comp_HosRegister' THEN 15 WHEN 'Comp_HosCostMain' THEN 9 WHEN 'Comp_HosPrescriptionDetail' THEN 13 WHEN 'Join_PersonalRecord' THEN 11 WHEN 'Join_Canton' THEN 7 WHEN 'CFG_DrugCatalog' THEN 16 WHEN 'CFG_DiagnoseTreatItem' THEN 7 WHEN 'Global_DataDictionary' THEN 4 END AS width
  FROM prepared WHERE line <> '')
SELECT source_file, line_no, table_name,
       CASE WHEN width IS NOT NULL THEN list_transform(range(1, width + 1), lambda i: raw[i]) END AS fields
FROM split
