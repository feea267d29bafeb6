SELECT * EXCLUDE (distinct_values) FROM exact_extract_profile
