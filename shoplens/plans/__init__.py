"""Dashboards and jobs for a reporting day.

Each module exposes one function per view taking ``(spark, tables_dir)`` for
the standard reporting day, ``run_*`` jobs that write the views, and each
view's expected result as DuckDB SQL (used by the tests).
"""
