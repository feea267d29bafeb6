"""Clinic visit analytics: top diagnoses, monthly trends and flu alerts."""
