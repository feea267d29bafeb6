"""School attendance: chronic absence reporting and data quality metrics for the daily extract."""
