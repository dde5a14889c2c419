WITH ids AS (
    SELECT user_site_province_id,
           coalesce(sum(units), 0)::BIGINT AS raw_units,
           coalesce(sum(units) FILTER (is_first_row_copy), 0)::BIGINT AS dropped_units,
           (SELECT count(*) FROM typed_cities AS city
            WHERE NOT city.is_first_row_copy AND dim_province_id = user_site_province_id) AS city_rows
    FROM typed_order_lines
    GROUP BY user_site_province_id
)
SELECT *,
       CASE WHEN city_rows = 0 THEN raw_units - dropped_units ELSE 0 END AS unmatched_units,
       (raw_units - dropped_units) * city_rows AS reported_units
FROM ids
