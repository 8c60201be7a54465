"""Jobs: each reads the raw tables under a folder, runs the operators and writes what it must.

Every job takes ``(spark, source)``, where ``source`` is the folder holding the raw tables, and
returns a DataFrame. Derived tables go under the session's ``spark.checkpoint.dir``.
"""
