SELECT line_no, transaction_amount, transaction_date, quantity, customer_age, is_fraudulent, account_age_days,
       transaction_hour
FROM typed_payments
