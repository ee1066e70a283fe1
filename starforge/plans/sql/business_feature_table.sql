-- business_feature_table: expected result in DuckDB SQL over the source tables.
WITH tokens AS (
    SELECT business_id, unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS piece
    FROM (SELECT business_id, string_split(categories, ',') AS parts FROM businesses
          WHERE categories IS NOT NULL AND categories <> '')
), trimmed AS (
    SELECT business_id, CAST(position AS INTEGER) AS position, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category FROM tokens
), counts AS (SELECT category, CAST(count(*) AS BIGINT) AS n FROM trimmed GROUP BY category), top AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
    FROM counts ORDER BY n DESC, category LIMIT 10
), opening AS (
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
), slots AS (
    SELECT business_id, CAST(max(coalesce(cardinality(time), 0)) AS BIGINT) AS checkin_slots
    FROM checkins GROUP BY business_id
), tip_photo AS (
    SELECT business_id, CAST(sum(t) AS BIGINT) AS tips, CAST(sum(p) AS BIGINT) AS photos
    FROM (SELECT business_id, 1 AS t, 0 AS p FROM tips
          UNION ALL SELECT business_id, 0 AS t, 1 AS p FROM photos)
    GROUP BY business_id
), business_features AS (
    SELECT b.business_id, b.stars AS business_stars, b.review_count AS business_review_count, b.is_open,
           coalesce(TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE), CAST(2 AS DOUBLE)) AS price_range,
           CASE WHEN lower(attributes['BusinessAcceptsCreditCards']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS card_accepted,
           CASE WHEN lower(attributes['RestaurantsTakeOut']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS takeout,
           CASE WHEN lower(attributes['RestaurantsReservations']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS reservations,
           CASE WHEN lower(attributes['RestaurantsDelivery']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS delivery,
           CASE WHEN contains(attributes['GoodForMeal'], '''breakfast'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS breakfast, CASE WHEN contains(attributes['GoodForMeal'], '''lunch'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS lunch,
           CASE WHEN contains(attributes['GoodForMeal'], '''dinner'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS dinner, CASE WHEN contains(attributes['GoodForMeal'], '''brunch'': True') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS brunch,
           CASE WHEN lower(attributes['WheelchairAccessible']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS wheelchair_accessible,
           CASE WHEN lower(attributes['OutdoorSeating']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS outdoor_seating,
           CASE WHEN lower(attributes['HasTV']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS has_tv,
           CASE WHEN lower(attributes['GoodForKids']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS good_for_kids,
           CASE WHEN lower(attributes['RestaurantsGoodForGroups']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS good_for_groups,
           CASE WHEN attributes['WiFi'] IN ('free', 'paid') THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS wifi,
           CASE WHEN attributes IS NULL THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE) END AS restaurants_price_range,
           CASE WHEN lower(attributes['RestaurantsDelivery']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS restaurants_delivery,
           CASE WHEN lower(attributes['RestaurantsTakeOut']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS restaurants_takeout,
           CASE WHEN b.latitude IS NULL OR isnan(b.latitude) THEN CAST(0 AS DOUBLE) ELSE b.latitude END AS lat_f,
           CASE WHEN b.longitude IS NULL OR isnan(b.longitude) THEN CAST(0 AS DOUBLE) ELSE b.longitude END AS long_f,
           coalesce(s.checkin_slots, 0) AS checkin_slots,
           coalesce(h.opening_time, (SELECT opening_fill FROM fills)) AS opening_time_f,
           coalesce(h.closing_time, (SELECT closing_fill FROM fills)) AS closing_time_f,
           coalesce(CAST(h.days_open AS DOUBLE), (SELECT days_open_fill FROM fills)) AS days_open_f,
           coalesce(tp.tips, 0) AS tips, coalesce(tp.photos, 0) AS photos,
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
    LEFT JOIN hours_features h ON h.business_id = b.business_id
    LEFT JOIN slots s ON s.business_id = b.business_id
    LEFT JOIN tip_photo tp ON tp.business_id = b.business_id
)
SELECT business_id, business_stars, business_review_count, is_open, price_range, card_accepted, takeout, reservations, delivery, breakfast, lunch, dinner, brunch, wheelchair_accessible, outdoor_seating, has_tv, good_for_kids, good_for_groups, wifi, restaurants_price_range, restaurants_delivery, restaurants_takeout, lat_f, long_f, checkin_slots, opening_time_f, closing_time_f, days_open_f, tips, photos, business_cat_1, business_cat_2, business_cat_3, business_cat_4, business_cat_5, business_cat_6, business_cat_7, business_cat_8, business_cat_9, business_cat_10 FROM business_features
