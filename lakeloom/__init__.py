"""lakeloom: data-lake jobs (word counts, user-table ETL, topic and file
movement) written as Spark DataFrame, SQL and Structured Streaming code.

Subpackages: ``sources`` and ``sinks`` (I/O), ``functions`` (column
expressions), ``operators`` (DataFrame-to-DataFrame steps), ``plans`` (batch
jobs), ``streaming`` (streaming jobs); ``session`` holds the session settings
and the shared checkpoint folder.
"""
