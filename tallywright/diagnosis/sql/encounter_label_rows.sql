SELECT * EXCLUDE (sent_at) FROM timed_visit_labels
