SELECT user_id, event_type, event_day FROM typed_actions WHERE event_day BETWEEN DATE '2019-11-11' AND DATE '2019-11-17'
