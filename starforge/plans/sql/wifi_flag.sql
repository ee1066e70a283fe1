-- wifi_flag: expected result in DuckDB SQL over the source tables.
SELECT business_id, CASE WHEN attributes['WiFi'] IN ('free', 'paid') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS wifi FROM businesses
