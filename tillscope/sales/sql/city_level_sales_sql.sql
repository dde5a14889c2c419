SELECT city_level,
       count(*) AS line_count,
       count(DISTINCT sale_ord_id) AS order_count,
       sum(units)::BIGINT AS units,
       round(sum(exact_revenue), 2)::DOUBLE AS revenue
FROM typed_order_lines
LEFT JOIN first_city_rows ON user_site_city_id = dim_city_id
GROUP BY city_level
