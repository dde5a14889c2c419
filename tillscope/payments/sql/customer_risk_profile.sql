SELECT min(line_no) AS first_line_no,
       left(md5(customer_id), 8) AS customer_mask,
       count(*) AS payment_count,
       count(*) FILTER (is_fraud) AS frauds,
       round(sum(exact_amount), 3)::DOUBLE AS total_amount,
       max(transaction_date) AS last_payment,
       min(transaction_date) FILTER (is_fraud) AS first_fraud,
       first(payment_method ORDER BY uses DESC, payment_method NULLS LAST) AS usual_method
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, payment_method) AS uses FROM typed_payments)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
