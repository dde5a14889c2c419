SELECT brandname,
       sum(greatest(units, 0))::BIGINT AS sold_units,
       -sum(least(units, 0))::BIGINT AS returned_units,
       coalesce(round(-sum(exact_revenue) FILTER (units < 0), 2), 0)::DOUBLE AS refunded,
       returned_units / nullif(sold_units, 0) AS return_rate
FROM typed_order_lines
GROUP BY brandname
