SELECT * EXCLUDE (sent_at) FROM accepted_visits
