-- neighbourhood_features: expected result in DuckDB SQL over the source tables.
WITH places AS (
    SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
           list_filter(list_transform(string_split(coalesce(categories, ''), ','),
               lambda c: regexp_replace(c, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
               lambda c: c <> '') AS labels
    FROM businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.business_id, b.stars, list_has_any(a.labels, b.labels) AS rival,
           2 * 6371.0 * asin(least(1.0, sqrt(sin((a.lat - b.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
    FROM places a JOIN places b ON a.business_id <> b.business_id
), found AS (
    SELECT business_id, count(*) FILTER (km <= 2) AS neighbours, count(*) FILTER (km <= 2 AND rival) AS rivals,
           avg(stars) FILTER (km <= 2) AS mean_stars, min(km) AS nearest_km
    FROM pairs GROUP BY business_id
)
SELECT b.business_id, CASE WHEN p.business_id IS NOT NULL THEN coalesce(neighbours, 0) END AS neighbours,
       CASE WHEN p.business_id IS NOT NULL THEN coalesce(rivals, 0) END AS rivals, mean_stars, nearest_km
FROM businesses b LEFT JOIN places p USING (business_id) LEFT JOIN found f USING (business_id)
