SELECT line_no, left(md5(transaction_id), 8) AS transaction_id, left(md5(customer_id), 8) AS customer_id
FROM typed_payments
