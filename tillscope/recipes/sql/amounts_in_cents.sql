SELECT line_no, round(exact_amount, 2)::DOUBLE AS amount FROM typed_payments
