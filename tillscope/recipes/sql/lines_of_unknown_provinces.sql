SELECT user_site_province_id, count(*) AS line_count
FROM typed_order_lines
WHERE NOT EXISTS (FROM typed_cities WHERE dim_province_id = user_site_province_id)
GROUP BY ALL
