-- activity_counts: expected result in DuckDB SQL over the source tables.
WITH slots AS (
    SELECT business_id, CAST(max(coalesce(cardinality(time), 0)) AS BIGINT) AS checkin_slots
    FROM checkins GROUP BY business_id
), tip_photo AS (
    SELECT business_id, CAST(sum(t) AS BIGINT) AS tips, CAST(sum(p) AS BIGINT) AS photos
    FROM (SELECT business_id, 1 AS t, 0 AS p FROM tips
          UNION ALL SELECT business_id, 0 AS t, 1 AS p FROM photos)
    GROUP BY business_id
)
SELECT b.business_id, coalesce(s.checkin_slots, 0) AS checkin_slots,
       coalesce(tp.tips, 0) AS tips, coalesce(tp.photos, 0) AS photos
FROM businesses b LEFT JOIN slots s USING (business_id) LEFT JOIN tip_photo tp USING (business_id)
