"""Scalar expression builders.

Except for `similarity`, they take and return Spark SQL expression strings for use with `selectExpr`, `where` and
`exprs`. A string is sent to the JVM in a single Py4J call, whereas a Column tree needs several calls per operator.
"""
