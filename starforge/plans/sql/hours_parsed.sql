-- hours_parsed: expected result in DuckDB SQL over the source tables.
SELECT business_id, day, TRY_CAST(replace(string_split(v, '-')[1], ':', '.') AS DOUBLE) AS open_time, TRY_CAST(replace(string_split(v, '-')[2], ':', '.') AS DOUBLE) AS close_time
FROM (SELECT business_id, unnest(map_keys(hours)) AS day, unnest(map_values(hours)) AS v FROM businesses)
