"""Named jobs. Each reads its tables from a folder and returns a DataFrame.

A folder holds tables as ``<folder>/<name>.parquet`` (see
``reelcount.sources.tables``). Results are lazy DataFrames: nothing runs
until the caller writes or collects them.
"""
