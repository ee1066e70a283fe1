-- ingest_checkins: expected result in DuckDB SQL over the source tables.
SELECT business_id, any_value(time) AS time FROM checkins GROUP BY business_id
