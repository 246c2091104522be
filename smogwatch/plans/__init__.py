"""End-to-end jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the tables as ``<name>.parquet``. Each job
module also carries reference SQL (DuckDB dialect, over views named after
the tables) stating what its jobs return; the tests compare the two.
"""
