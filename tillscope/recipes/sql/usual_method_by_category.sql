SELECT product_category, payment_method, count(*) AS count
FROM typed_payments
GROUP BY product_category, payment_method
QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, payment_method NULLS LAST) = 1
