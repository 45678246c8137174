"""Domain-agnostic DataFrame operators for history tracking and data quality.

Column arguments are names or Spark SQL expressions. Each operator documents what it shuffles and
how it behaves under key skew.
"""
