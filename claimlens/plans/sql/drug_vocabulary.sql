SELECT DISTINCT drug_norm AS drugName FROM normalized WHERE DrugName <> '0'
