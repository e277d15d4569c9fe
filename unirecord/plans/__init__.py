"""Jobs over the extracts of one folder. Each job is a function ``(spark, folder) -> DataFrame``.

Jobs whose result SQL can state exactly carry that SQL (DuckDB dialect, over views named after
the four tables) as a module constant next to the job; the test suite compares both.
"""
