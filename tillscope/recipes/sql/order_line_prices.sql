SELECT line_no, brandname, unit_price FROM typed_order_lines
