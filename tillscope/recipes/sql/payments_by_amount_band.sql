SELECT amount_band, count(*) AS count FROM typed_payments GROUP BY amount_band
ORDER BY list_position(['0-100', '101-500', '501-1000', '1000up'], amount_band)
