"""Spark SQL expression builders shared by the operators.

These build SQL strings rather than `Column` objects: every `Column` operation is a round trip to the JVM,
and the wide KPI tables would need thousands of them just to construct the query plan.
"""
