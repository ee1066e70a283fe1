-- decimal_hours_features: expected result in DuckDB SQL over the source tables.
WITH opening AS (
    SELECT business_id, CASE WHEN len(o) > 0 THEN list_sum(o) / len(o) END AS opening_time
    FROM (SELECT business_id,
                 list_filter(list_transform(map_values(hours), lambda v: (CASE WHEN len(string_split(string_split(v, '-')[1], ':')) = 1 AND regexp_full_match(string_split(v, '-')[1], '[0-9]+') THEN CAST(string_split(v, '-')[1] AS DOUBLE) WHEN len(string_split(string_split(v, '-')[1], ':')) = 2 AND regexp_full_match(string_split(string_split(v, '-')[1], ':')[1], '[0-9]+') AND regexp_full_match(string_split(string_split(v, '-')[1], ':')[2], '[0-9]+') THEN CAST(string_split(string_split(v, '-')[1], ':')[1] AS DOUBLE) + CAST(string_split(string_split(v, '-')[1], ':')[2] AS DOUBLE) / 60.0 END)), lambda x: x IS NOT NULL) AS o
          FROM businesses)
), closes AS (
    SELECT business_id, (CASE WHEN len(string_split(string_split(v, '-')[2], ':')) = 1 AND regexp_full_match(string_split(v, '-')[2], '[0-9]+') THEN CAST(string_split(v, '-')[2] AS DOUBLE) WHEN len(string_split(string_split(v, '-')[2], ':')) = 2 AND regexp_full_match(string_split(string_split(v, '-')[2], ':')[1], '[0-9]+') AND regexp_full_match(string_split(string_split(v, '-')[2], ':')[2], '[0-9]+') THEN CAST(string_split(string_split(v, '-')[2], ':')[1] AS DOUBLE) + CAST(string_split(string_split(v, '-')[2], ':')[2] AS DOUBLE) / 60.0 END) AS c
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
SELECT b.business_id, o.opening_time, c.closing_time
FROM businesses b LEFT JOIN opening o USING (business_id) LEFT JOIN closing c USING (business_id)
