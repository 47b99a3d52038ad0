"""End-to-end jobs over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Additional parameters are keyword-only. Jobs that write data accept an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`.
"""
