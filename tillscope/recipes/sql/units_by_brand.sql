SELECT brandname, sum(units)::BIGINT AS units, sum(quantity) AS quantity FROM typed_order_lines GROUP BY brandname
