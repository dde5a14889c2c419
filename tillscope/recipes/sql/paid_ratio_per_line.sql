SELECT line_no, unit_price / nullif(list_price, 0) AS paid_ratio FROM typed_order_lines
