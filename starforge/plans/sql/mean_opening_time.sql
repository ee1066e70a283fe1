-- mean_opening_time: expected result in DuckDB SQL over the source tables.
WITH opening AS (
    SELECT business_id, CASE WHEN len(o) > 0 THEN list_sum(o) / len(o) END AS opening_time
    FROM (SELECT business_id,
                 list_filter(list_transform(map_values(hours), lambda v: TRY_CAST(replace(string_split(v, '-')[1], ':', '.') AS DOUBLE)), lambda x: x IS NOT NULL) AS o
          FROM businesses)
)
SELECT b.business_id, o.opening_time FROM businesses b LEFT JOIN opening o USING (business_id)
