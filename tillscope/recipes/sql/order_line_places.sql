SELECT line_no, user_site_city_id AS dim_city_id, user_site_province_id AS dim_province_id FROM typed_order_lines
