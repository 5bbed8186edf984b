"""Column expressions: CSV field splitting, strict parsing and calendar parts.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none needs a Python UDF.
"""
