"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings for use in `selectExpr`, `where` or
`F.expr`. All of them compile to built-in expressions, and none depends on the session time zone.
"""
