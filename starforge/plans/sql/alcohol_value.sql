-- alcohol_value: expected result in DuckDB SQL over the source tables.
SELECT business_id,
       CASE WHEN attributes IS NULL THEN '0.0' ELSE coalesce(attributes['Alcohol'], 'false') END AS alcohol
FROM businesses
