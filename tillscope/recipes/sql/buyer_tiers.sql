SELECT user_id, tier_label AS tier FROM buyer_scores
