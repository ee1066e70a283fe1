-- ingest_ratings: expected result in DuckDB SQL over the source tables.
SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
       any_value(stars) AS stars, any_value(rated_at) AS rated_at
FROM ratings WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY review_id
