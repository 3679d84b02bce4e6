"""Column expressions: tokenizers, CSV record cutting, UTF-8 / base64 / JSON
decoding and text helpers. All are built-in Spark functions."""
