-- days_open: expected result in DuckDB SQL over the source tables.
SELECT business_id, CAST(CASE WHEN cardinality(hours) > 0 THEN cardinality(hours) END AS BIGINT) AS days_open
FROM businesses
