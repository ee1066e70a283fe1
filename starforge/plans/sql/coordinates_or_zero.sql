-- coordinates_or_zero: expected result in DuckDB SQL over the source tables.
SELECT business_id,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN CAST(0 AS DOUBLE) ELSE latitude END AS lat_f,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN CAST(0 AS DOUBLE) ELSE longitude END AS long_f
FROM businesses
