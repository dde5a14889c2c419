SELECT city.line_no, dim_city_name, dim_province_name, sum(units)::BIGINT AS province_units
FROM typed_order_lines
JOIN typed_cities AS city ON user_site_province_id = dim_province_id
GROUP BY ALL
