-- filled_hours_features: expected result in DuckDB SQL over the source tables.
WITH opening AS (
    SELECT business_id, CASE WHEN len(o) > 0 THEN list_sum(o) / len(o) END AS opening_time
    FROM (SELECT business_id,
                 list_filter(list_transform(map_values(hours), lambda v: TRY_CAST(replace(string_split(v, '-')[1], ':', '.') AS DOUBLE)), lambda x: x IS NOT NULL) AS o
          FROM businesses)
), closes AS (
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
), hours_features AS (
    SELECT b.business_id, opening.opening_time, closing.closing_time,
           CAST(CASE WHEN cardinality(b.hours) > 0 THEN cardinality(b.hours) END AS BIGINT) AS days_open
    FROM businesses b LEFT JOIN opening USING (business_id) LEFT JOIN closing USING (business_id)
), closing_values AS (
    SELECT closing_time, count(*) AS n FROM hours_features
    WHERE closing_time IS NOT NULL AND closing_time <> 0 GROUP BY closing_time
), fills AS (
    SELECT CAST(coalesce(sum(opening_time), 0) AS DOUBLE) / count(*) AS opening_fill,
           CAST(avg(opening_time) AS DOUBLE) AS opening_fill_present_only,
           (SELECT CASE WHEN min(closing_time) > 6 THEN max(closing_time) ELSE min(closing_time) END FROM closing_values
            WHERE n = (SELECT max(n) FROM closing_values)) AS closing_fill,
           CAST(avg(days_open) AS DOUBLE) AS days_open_fill
    FROM hours_features
)
SELECT business_id,
       coalesce(opening_time, (SELECT opening_fill FROM fills)) AS opening_time_f,
       coalesce(closing_time, (SELECT closing_fill FROM fills)) AS closing_time_f,
       coalesce(CAST(days_open AS DOUBLE), (SELECT days_open_fill FROM fills)) AS days_open_f
FROM hours_features
