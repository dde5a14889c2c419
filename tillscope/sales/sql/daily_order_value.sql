SELECT first_day AS order_day,
       count(DISTINCT sale_ord_id) AS orders,
       count(*) / orders AS lines_per_order,
       coalesce(round(sum(exact_revenue), 2), 0)::DOUBLE AS revenue,
       revenue / orders AS order_value
FROM (SELECT *, min(order_day) OVER (PARTITION BY sale_ord_id) AS first_day FROM typed_order_lines)
WHERE sale_ord_id IS NOT NULL
GROUP BY first_day
