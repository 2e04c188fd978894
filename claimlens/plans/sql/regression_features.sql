SELECT instant, CAST([mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed] AS DOUBLE[])
         AS features,
       CAST(cnt AS DOUBLE) AS label
FROM hourly_usage
