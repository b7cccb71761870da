"""Column expressions shared by batch and streaming jobs.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so it runs inside the JVM under whole-stage code generation.
"""
