-- ingest_businesses: expected result in DuckDB SQL over the source tables.
SELECT * FROM businesses
