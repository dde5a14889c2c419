SELECT count(*) AS payment_count FROM payments
