-- similar_businesses: expected result in DuckDB SQL over the source tables.
WITH clean AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id, any_value(stars) AS stars
    FROM ratings WHERE stars BETWEEN 1 AND 5 GROUP BY review_id
), scores AS (
    SELECT user_id, business_id, avg(stars) AS score FROM clean
    WHERE user_id IN (SELECT user_id FROM reviewers) AND business_id IN (SELECT business_id FROM businesses)
    GROUP BY user_id, business_id
), moved AS (
    SELECT user_id, business_id, score - avg(score) OVER (PARTITION BY user_id) AS deviation FROM scores
), spreads AS (
    SELECT business_id, sum(deviation * deviation) AS squares FROM moved GROUP BY business_id
), pairs AS (
    SELECT a.business_id, b.business_id AS similar_id, sum(a.deviation * b.deviation) AS products,
           count(*) AS common_reviewers
    FROM moved a JOIN moved b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id
), likened AS (
    SELECT p.business_id, similar_id, round(products / sqrt(s.squares * t.squares), 6) AS similarity, common_reviewers
    FROM pairs p JOIN spreads s ON s.business_id = p.business_id JOIN spreads t ON t.business_id = similar_id
    WHERE common_reviewers >= 3 AND s.squares >= 1e-9 AND t.squares >= 1e-9
)
SELECT business_id, CAST(row_number() OVER best AS INTEGER) AS rank, similar_id, similarity, common_reviewers
FROM likened WHERE similarity > 0
WINDOW best AS (PARTITION BY business_id ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
