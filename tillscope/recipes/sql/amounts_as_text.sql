SELECT line_no, round(exact_amount, 2)::VARCHAR AS amount FROM typed_payments
