"""Column expressions composed from Spark's built-in functions.

Building a large expression takes thousands of calls from Python into the JVM. Columns are
immutable and session-independent, so those that depend only on column names are cached.
"""
