SELECT line_no, units, unit_price, units * unit_price AS revenue FROM typed_order_lines
