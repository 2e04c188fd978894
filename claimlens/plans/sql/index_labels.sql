SELECT species AS label, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label_index,
       count(*) AS count
FROM flower_samples GROUP BY species
