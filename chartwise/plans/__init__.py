"""Analyses and jobs composed from the operators.

Every job function takes ``(spark, base_dir, ...)``: it reads the source
tables from ``base_dir`` and returns a lazy DataFrame (jobs that must write
tables do so and return what they wrote, read back). The building blocks they
use take DataFrames and can be reused on any table with the same columns.
"""
