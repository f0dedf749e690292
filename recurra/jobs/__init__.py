"""Batch jobs that write their results to storage.

Each job takes a SparkSession and input and output directories, and returns its main result read back from storage.
Rerunning with the same output directory resumes the job or updates its tables. If no output directory is given,
a new one is created under `spark.checkpoint.dir`. The `sql/` directory holds reference SQL for the results.
"""
