SELECT line_no, list_price - unit_price AS discount FROM typed_order_lines
