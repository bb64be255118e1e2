"""The analyses: each is a lazy function from typed tables to a DataFrame,
with a ``*_job(spark, tables_dir)`` companion that reads the tables it needs.
"""
