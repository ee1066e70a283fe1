-- error_histogram: expected result in DuckDB SQL over the source tables.
WITH standin AS (
    SELECT h.user_id, h.business_id, h.stars,
           (CASE WHEN r.user_id IS NULL THEN 3.0 ELSE r.average_stars END
            + CASE WHEN b.business_id IS NULL THEN 3.0 ELSE b.stars END) / 2.0 AS prediction,
           r.user_id IS NOT NULL AS known_user, b.business_id IS NOT NULL AS known_business
    FROM holdout_pairs h
    LEFT JOIN (SELECT DISTINCT user_id, average_stars FROM reviewers) r ON r.user_id = h.user_id
    LEFT JOIN (SELECT DISTINCT business_id, stars FROM businesses) b ON b.business_id = h.business_id
), errs AS (
    SELECT CAST(least(floor(abs(prediction - stars)), 4) AS INTEGER) AS bucket
    FROM standin WHERE stars IS NOT NULL AND prediction IS NOT NULL
), buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(5)),
counted AS (SELECT b.bucket, CAST(count(e.bucket) AS BIGINT) AS n FROM buckets b LEFT JOIN errs e USING (bucket) GROUP BY b.bucket)
SELECT bucket, CAST(bucket AS DOUBLE) AS lower, CASE WHEN bucket < 4 THEN CAST(bucket + 1 AS DOUBLE) END AS upper, n,
       100.0 * n / sum(n) OVER () AS pct
FROM counted
