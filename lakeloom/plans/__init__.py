"""Batch jobs: word counts (``wordcount``), per-file statistics and
notifications (``files``), user-table ETL (``users``) and message-topic
reports (``messages``). Each module ends with ``run_*`` functions taking
``(spark, data_dir)`` and with DuckDB SQL stating the expected results."""
