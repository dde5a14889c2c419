SELECT brandname, min(unit_price) AS min_price, max(unit_price) AS max_price, count(*) AS priced_lines
FROM typed_order_lines
WHERE unit_price <> 0
GROUP BY brandname
