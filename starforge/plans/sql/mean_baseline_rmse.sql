-- mean_baseline_rmse: expected result in DuckDB SQL over the source tables.
WITH clean AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
           any_value(stars) AS stars
    FROM ratings WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY review_id
), reviewer_features AS (
    SELECT user_id, average_stars, review_count AS client_review_count, useful, funny, cool, fans,
           compliment_note, compliment_hot
    FROM reviewers
), training_rows AS (
    SELECT c.review_id, c.user_id, c.business_id, c.stars, r.average_stars
    FROM clean c JOIN reviewers r ON r.user_id = c.user_id
    JOIN businesses b ON b.business_id = c.business_id
), profiles AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings, min(stars) AS min_stars, max(stars) AS max_stars,
           sum((stars - average_stars) * (stars - average_stars)) AS sq_dev_sum,
           sum((stars - average_stars) * (stars - average_stars)) / count(*) AS mean_sq_dev
    FROM training_rows GROUP BY user_id
), train_mean AS (SELECT avg(stars) AS m FROM training_rows)
SELECT (SELECT m FROM train_mean) AS train_mean, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg((stars - (SELECT m FROM train_mean)) * (stars - (SELECT m FROM train_mean)))) AS rmse
FROM holdout_pairs WHERE stars IS NOT NULL
