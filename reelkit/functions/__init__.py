"""Row-level column expressions that run inside the JVM.

They accept a column name or any SQL expression and are written in SQL, so a whole expression
reaches Spark in one call. The Column API makes about a dozen Py4J calls per operator.
"""
