"""Spark SQL expression builders.

The functions in this package take and return SQL expression strings, such as ``"upper(trim(sku))"``. These are
passed to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``, so they run as built-in, code-generated
expressions, and a wide projection needs one JVM call instead of one per expression node.
"""
