"""Scalar expressions composed from Spark's built-in functions.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``functions.expr``.
Composing strings avoids a JVM call per operator, which keeps planning fast for wide projections.
"""
