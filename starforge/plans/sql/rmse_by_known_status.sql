-- rmse_by_known_status: expected result in DuckDB SQL over the source tables.
WITH standin AS (
    SELECT h.user_id, h.business_id, h.stars,
           (CASE WHEN r.user_id IS NULL THEN 3.0 ELSE r.average_stars END
            + CASE WHEN b.business_id IS NULL THEN 3.0 ELSE b.stars END) / 2.0 AS prediction,
           r.user_id IS NOT NULL AS known_user, b.business_id IS NOT NULL AS known_business
    FROM holdout_pairs h
    LEFT JOIN (SELECT DISTINCT user_id, average_stars FROM reviewers) r ON r.user_id = h.user_id
    LEFT JOIN (SELECT DISTINCT business_id, stars FROM businesses) b ON b.business_id = h.business_id
)
SELECT known_user, known_business, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse
FROM standin WHERE stars IS NOT NULL AND prediction IS NOT NULL GROUP BY known_user, known_business
