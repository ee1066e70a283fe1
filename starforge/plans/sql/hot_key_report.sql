-- hot_key_report: expected result in DuckDB SQL over the source tables.
SELECT 'checkins.business_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT business_id AS id, CAST(count(*) AS BIGINT) AS rows FROM checkins GROUP BY business_id))
WHERE rank <= 5
UNION ALL
SELECT 'tips.business_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT business_id AS id, CAST(count(*) AS BIGINT) AS rows FROM tips GROUP BY business_id))
WHERE rank <= 5
UNION ALL
SELECT 'tips.user_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT user_id AS id, CAST(count(*) AS BIGINT) AS rows FROM tips GROUP BY user_id))
WHERE rank <= 5
UNION ALL
SELECT 'photos.business_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT business_id AS id, CAST(count(*) AS BIGINT) AS rows FROM photos GROUP BY business_id))
WHERE rank <= 5
UNION ALL
SELECT 'ratings.user_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT user_id AS id, CAST(count(*) AS BIGINT) AS rows FROM ratings GROUP BY user_id))
WHERE rank <= 5
UNION ALL
SELECT 'ratings.business_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT business_id AS id, CAST(count(*) AS BIGINT) AS rows FROM ratings GROUP BY business_id))
WHERE rank <= 5
UNION ALL
SELECT 'holdout_pairs.user_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT user_id AS id, CAST(count(*) AS BIGINT) AS rows FROM holdout_pairs GROUP BY user_id))
WHERE rank <= 5
UNION ALL
SELECT 'holdout_pairs.business_id' AS source, CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share
FROM (SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id) AS rank, sum(rows) OVER () AS total
      FROM (SELECT business_id AS id, CAST(count(*) AS BIGINT) AS rows FROM holdout_pairs GROUP BY business_id))
WHERE rank <= 5
