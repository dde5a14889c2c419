SELECT *
FROM (SELECT line_no, transaction_amount, payment_method, product_category, is_fraudulent FROM typed_payments)
WHERE COLUMNS(*) IS NOT NULL
