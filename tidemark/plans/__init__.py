"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the
stored tables in ``data_dir`` and returns the result as a DataFrame.

Jobs that must also leave a table behind write it under the session's
shared folder (``spark.checkpoint.dir``) and return it read back.
"""
