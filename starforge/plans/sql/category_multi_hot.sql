-- category_multi_hot: expected result in DuckDB SQL over the source tables.
WITH tokens AS (
    SELECT business_id, unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS piece
    FROM (SELECT business_id, string_split(categories, ',') AS parts FROM businesses
          WHERE categories IS NOT NULL AND categories <> '')
), trimmed AS (
    SELECT business_id, CAST(position AS INTEGER) AS position, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category FROM tokens
), counts AS (SELECT category, CAST(count(*) AS BIGINT) AS n FROM trimmed GROUP BY category), top AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
    FROM counts ORDER BY n DESC, category LIMIT 10
)
SELECT b.business_id,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 1)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_1,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 2)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_2,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 3)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_3,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 4)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_4,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 5)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_5,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 6)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_6,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 7)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_7,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 8)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_8,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 9)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_9,
       CAST(CASE WHEN b.categories IS NOT NULL AND b.categories <> '' AND list_contains(string_split(b.categories, ','), (SELECT category FROM top WHERE rank = 10)) THEN 1 ELSE 0 END AS INTEGER) AS business_cat_10
FROM businesses b
