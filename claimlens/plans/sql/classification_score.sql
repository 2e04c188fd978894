WITH scored AS (
  SELECT species AS t, CASE WHEN petal_length < 2.5 THEN 'Flos-aurea' WHEN petal_length < 4.9 THEN 'Flos-caerulea'
                            ELSE 'Flos-rubra' END AS p
  FROM flower_samples),
per AS (
  SELECT k.t, k.actual, coalesce(tp.c, 0) AS tp, coalesce(pr.c, 0) AS predicted
  FROM (SELECT t, count(*) AS actual FROM scored GROUP BY t) k
  LEFT JOIN (SELECT t, count(*) AS c FROM scored WHERE t = p GROUP BY t) tp ON tp.t = k.t
  LEFT JOIN (SELECT p, count(*) AS c FROM scored GROUP BY p) pr ON pr.p = k.t),
f AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS prec,
            tp / actual AS rec FROM per)
SELECT sum(actual * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END) / sum(actual) AS f1,
       sum(tp) / sum(actual) AS accuracy, CAST(sum(actual) AS BIGINT) AS n
FROM f
