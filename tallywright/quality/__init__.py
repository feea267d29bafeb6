"""Data quality checks: the rules that gate publishing, and reports of their violations."""
