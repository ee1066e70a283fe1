-- point_in_time_features: expected result in DuckDB SQL over the source tables.
WITH clean AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
           any_value(rated_at) AS rated_at, any_value(stars) AS stars
    FROM ratings WHERE stars BETWEEN 1 AND 5 GROUP BY review_id
), rated AS (
    SELECT * FROM clean
    WHERE user_id IN (SELECT user_id FROM reviewers) AND business_id IN (SELECT business_id FROM businesses)
)
SELECT review_id, user_id, business_id, rated_at, stars,
       count(*) OVER of_user AS user_n, avg(stars) OVER of_user AS user_mean,
       count(*) OVER of_business AS business_n, avg(stars) OVER of_business AS business_mean,
       count(*) OVER of_pair AS pair_n, avg(stars) OVER of_pair AS pair_mean,
       (SELECT count(*) FROM tips WHERE tips.business_id = rated.business_id AND tip_at < rated_at) AS tips
FROM rated
WINDOW of_user AS (PARTITION BY user_id ORDER BY rated_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       of_business AS (PARTITION BY business_id ORDER BY rated_at
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       of_pair AS (PARTITION BY user_id, business_id ORDER BY rated_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
