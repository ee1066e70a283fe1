-- meal_flags: expected result in DuckDB SQL over the source tables.
SELECT business_id, CASE WHEN contains(attributes['GoodForMeal'], '''breakfast'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS breakfast, CASE WHEN contains(attributes['GoodForMeal'], '''lunch'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS lunch, CASE WHEN contains(attributes['GoodForMeal'], '''dinner'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS dinner, CASE WHEN contains(attributes['GoodForMeal'], '''brunch'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS brunch
FROM businesses
