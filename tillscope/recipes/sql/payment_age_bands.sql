SELECT line_no, coalesce(age_band, 'unknown') AS age_band FROM typed_payments
