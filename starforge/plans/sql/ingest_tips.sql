-- ingest_tips: expected result in DuckDB SQL over the source tables.
SELECT DISTINCT * FROM tips
