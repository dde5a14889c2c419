SELECT user_id, event_type, price FROM typed_actions WHERE is_purchase
