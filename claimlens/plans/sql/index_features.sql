SELECT * FROM (
  SELECT 0 AS feature_index, 'sepal_length' AS feature, count(DISTINCT sepal_length) AS distinct_values FROM flower_samples
  UNION ALL SELECT 1, 'sepal_width', count(DISTINCT sepal_width) FROM flower_samples
  UNION ALL SELECT 2, 'petal_length', count(DISTINCT petal_length) FROM flower_samples
  UNION ALL SELECT 3, 'petal_width', count(DISTINCT petal_width) FROM flower_samples)
  , LATERAL (SELECT distinct_values <= 4 AS categorical)
