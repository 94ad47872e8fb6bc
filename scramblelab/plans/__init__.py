"""Whole jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the raw tables as Parquet
(``scramble_export``, ``result_files``, ``grid_reads``).  Jobs that must
leave tables behind write them under the session's checkpoint folder.
"""
