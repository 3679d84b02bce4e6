"""Streaming jobs: windowed counts, de-duplication and archiving of a message
topic (``messages``); per-file and per-notification runs over arriving files
(``files``). Every query writes with a checkpoint."""
