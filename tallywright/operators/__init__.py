"""Domain-agnostic DataFrame operators.

They are designed for skewed data, where a single key or group of duplicate rows may make up a large share of a
table. Arguments that describe a computation are Spark SQL expression strings.
"""
