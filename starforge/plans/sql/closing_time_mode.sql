-- closing_time_mode: expected result in DuckDB SQL over the source tables.
WITH closes AS (
    SELECT business_id, TRY_CAST(replace(string_split(v, '-')[2], ':', '.') AS DOUBLE) AS c
    FROM (SELECT business_id, unnest(map_values(hours)) AS v FROM businesses)
), close_counts AS (
    SELECT business_id, c, count(*) AS n FROM closes WHERE c IS NOT NULL GROUP BY business_id, c
), close_top AS (
    SELECT business_id, max(n) AS m FROM close_counts GROUP BY business_id
), closing AS (
    SELECT x.business_id, CASE WHEN min(c) > 6 THEN max(c) ELSE min(c) END AS closing_time
    FROM close_counts x JOIN close_top y ON x.business_id = y.business_id AND x.n = y.m
    GROUP BY x.business_id
)
SELECT b.business_id, c.closing_time FROM businesses b LEFT JOIN closing c USING (business_id)
