"""Predefined pipelines that run the jobs and operators on a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
output use a new directory under ``spark.checkpoint.dir``.
"""
