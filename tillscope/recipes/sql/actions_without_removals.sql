SELECT user_id, event_type, product_id FROM typed_actions WHERE NOT contains(event_type, 'remove_from_cart')
