"""Predefined queries over a directory of raw tables. Each is a function that takes ``(spark, data_dir)``.

``data_dir`` holds ``purchase_orders``, ``order_updates``, ``order_workbooks``, ``upload_notices``, ``job_events`` and
``name_aliases``, each as ``<name>.parquet``. A query that runs a job creates a new lake under the shared checkpoint
directory and returns the job's stored output or report.
"""
