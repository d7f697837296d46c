"""Jobs that read the landing tables from a folder and run one operator chain.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame, so callers decide where results go.
"""
