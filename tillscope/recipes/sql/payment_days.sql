SELECT line_no, payment_day FROM typed_payments
