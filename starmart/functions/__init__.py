"""Column expressions shared by the builders and reports.

All are built from Spark's own functions, so they run inside whole-stage
code generation on the executors.
"""
