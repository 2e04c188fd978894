SELECT sqrt(avg((CAST(registered AS DOUBLE) - cnt) * (CAST(registered AS DOUBLE) - cnt))) AS rmse, count(*) AS n
FROM hourly_usage WHERE registered IS NOT NULL AND cnt IS NOT NULL
