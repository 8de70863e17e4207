"""Composite jobs and the entry functions that run them over one data set.

Every entry function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the landed input tables, and returns a DataFrame.
"""
