SELECT [CAST(sepal_length AS DOUBLE), sepal_width, petal_length, petal_width] AS features, species AS label
FROM flower_samples
