"""Writers: text lines, header CSV, run-stamped folders and tables with
overwrite, append, truncate-and-load and fan-out; all safe to repeat."""
