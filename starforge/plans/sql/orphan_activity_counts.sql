-- orphan_activity_counts: expected result in DuckDB SQL over the source tables.
SELECT 'checkins.business_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.business_id) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_ids
FROM checkins f LEFT JOIN (SELECT DISTINCT business_id FROM businesses) d ON d.business_id = f.business_id
UNION ALL
SELECT 'tips.business_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.business_id) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_ids
FROM tips f LEFT JOIN (SELECT DISTINCT business_id FROM businesses) d ON d.business_id = f.business_id
UNION ALL
SELECT 'tips.user_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.user_id) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_ids
FROM tips f LEFT JOIN (SELECT DISTINCT user_id FROM reviewers) d ON d.user_id = f.user_id
UNION ALL
SELECT 'photos.business_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.business_id) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_ids
FROM photos f LEFT JOIN (SELECT DISTINCT business_id FROM businesses) d ON d.business_id = f.business_id
UNION ALL
SELECT 'ratings.user_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.user_id) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_ids
FROM ratings f LEFT JOIN (SELECT DISTINCT user_id FROM reviewers) d ON d.user_id = f.user_id
UNION ALL
SELECT 'ratings.business_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.business_id) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_ids
FROM ratings f LEFT JOIN (SELECT DISTINCT business_id FROM businesses) d ON d.business_id = f.business_id
UNION ALL
SELECT 'holdout_pairs.user_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.user_id) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS orphan_ids
FROM holdout_pairs f LEFT JOIN (SELECT DISTINCT user_id FROM reviewers) d ON d.user_id = f.user_id
UNION ALL
SELECT 'holdout_pairs.business_id' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.business_id) FILTER (WHERE d.business_id IS NULL) AS BIGINT) AS orphan_ids
FROM holdout_pairs f LEFT JOIN (SELECT DISTINCT business_id FROM businesses) d ON d.business_id = f.business_id
