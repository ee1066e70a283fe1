-- ingest_holdout_pairs: expected result in DuckDB SQL over the source tables.
SELECT user_id, business_id, stars FROM holdout_pairs
