-- price_levels: expected result in DuckDB SQL over the source tables.
SELECT business_id, coalesce(TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE), CAST(2 AS DOUBLE)) AS price_range,
       CASE WHEN attributes IS NULL THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE) END AS restaurants_price_range
FROM businesses
