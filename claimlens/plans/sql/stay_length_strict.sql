SELECT HosRegisterCode, InHosDate, OutHosDate,
  CAST(coalesce(CASE
    WHEN regexp_full_match(InHosDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND regexp_full_match(OutHosDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN date_diff('day', CAST(try_strptime(InHosDate, '%Y-%m-%d %H:%M:%S') AS DATE),
                   CAST(try_strptime(OutHosDate, '%Y-%m-%d %H:%M:%S') AS DATE)) END, -1) AS INTEGER) AS DaysInHos
FROM hos_register
