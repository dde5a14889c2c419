SELECT line_no, transaction_amount FROM typed_payments
ORDER BY transaction_amount DESC NULLS LAST, line_no
LIMIT 5
