SELECT line_no, brandname, units FROM typed_order_lines WHERE NOT is_first_row_copy
