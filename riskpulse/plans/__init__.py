"""Jobs: one function per query, taking (spark, data_dir) and returning a DataFrame.

`data_dir` is a folder holding one `<table>.parquet` per input table. Jobs that
publish a table write it under the session's output root (see `config`) and
return a DataFrame reading the written table back.
"""
