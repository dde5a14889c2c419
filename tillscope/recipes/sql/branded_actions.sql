SELECT user_id, event_type, brand FROM typed_actions WHERE brand IS NOT NULL
