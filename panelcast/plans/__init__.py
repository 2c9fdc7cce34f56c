"""End-to-end jobs. Each takes ``(spark, root)``, where ``root`` is the
folder holding the stored tables as ``<name>.parquet``, and returns a
DataFrame; jobs that write also write under the session's shared folder."""
