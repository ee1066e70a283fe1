-- attribute_flags: expected result in DuckDB SQL over the source tables.
SELECT business_id,
       CASE WHEN lower(attributes['BusinessAcceptsCreditCards']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS card_accepted,
       CASE WHEN lower(attributes['RestaurantsTakeOut']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS takeout,
       CASE WHEN lower(attributes['RestaurantsReservations']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS reservations,
       CASE WHEN lower(attributes['RestaurantsDelivery']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS delivery,
       CASE WHEN lower(attributes['WheelchairAccessible']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS wheelchair_accessible,
       CASE WHEN lower(attributes['OutdoorSeating']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS outdoor_seating,
       CASE WHEN lower(attributes['HasTV']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS has_tv,
       CASE WHEN lower(attributes['GoodForKids']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS good_for_kids,
       CASE WHEN lower(attributes['RestaurantsGoodForGroups']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS good_for_groups,
       CASE WHEN lower(attributes['ByAppointmentOnly']) = 'true' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS by_appointment_only
FROM businesses
