"""Jobs over tables.

- ``jobs``: multi-step jobs that read tables, apply the operators and write
  (append, write a new version, or replace a derived table).
- ``queries``: one entry point per job, taking ``(spark, tables_dir)``.
"""
