SELECT user_id, event_ts, event_type, product_id, brand, price
FROM typed_actions
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_ts DESC, event_type DESC, product_id DESC, brand DESC, price DESC
) = 1
