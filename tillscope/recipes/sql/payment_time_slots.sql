SELECT line_no, time_slot FROM typed_payments
