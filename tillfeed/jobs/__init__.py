"""Job entry points. Each takes a session and a directory of input tables and returns a DataFrame.

Jobs that write output also take ``out_dir``, the root of a ``Lake``. Rerunning with the same
``out_dir`` resumes an interrupted run or processes new data incrementally. If it is omitted, the
job writes to a new directory under ``spark.checkpoint.dir``. Additional keyword arguments set
``Settings`` options.

The ``*_sql`` modules define each job's expected output as DuckDB reference queries for the tests.
"""
