SELECT dim_city_id, dim_city_name, dim_province_name, sum(units)::BIGINT AS units
FROM typed_order_lines
JOIN first_city_rows ON user_site_city_id = dim_city_id
WHERE units IS NOT NULL
GROUP BY ALL
ORDER BY units DESC, dim_city_id
LIMIT 5
