SELECT sum(units)::BIGINT AS units FROM typed_order_lines
