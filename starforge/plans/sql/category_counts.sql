-- category_counts: expected result in DuckDB SQL over the source tables.
WITH tokens AS (
    SELECT business_id, unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS piece
    FROM (SELECT business_id, string_split(categories, ',') AS parts FROM businesses
          WHERE categories IS NOT NULL AND categories <> '')
), trimmed AS (
    SELECT business_id, CAST(position AS INTEGER) AS position, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category FROM tokens
), counts AS (SELECT category, CAST(count(*) AS BIGINT) AS n FROM trimmed GROUP BY category)
SELECT category, n FROM counts
