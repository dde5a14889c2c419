SELECT payment_method, count(*) AS count, count(*) / (SELECT count(*) FROM payments) * 100 AS percentage
FROM typed_payments
GROUP BY payment_method
