SELECT line_no, amount_band, account_band FROM typed_payments
