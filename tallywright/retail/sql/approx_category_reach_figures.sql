SELECT * EXCLUDE (baskets) FROM exact_category_reach
