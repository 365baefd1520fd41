"""Row-level expressions.

Most functions take and return Spark SQL expression strings. Each expression then needs one JVM
call instead of one per operator, which matters for plans with dozens of features.
"""
