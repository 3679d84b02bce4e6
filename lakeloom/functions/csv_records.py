"""Parsing one CSV record per line with built-in expressions.

The dialect is the common spreadsheet one: ',' separates fields, a field
that starts with '"' is quoted, '""' inside quotes is one '"', a quote left
open runs to the end of the line, and text after a closing quote is kept
literally up to the next comma. Nothing is trimmed. A quote that does not
start a field is an ordinary character.

Fields are cut with one regular expression (every match consumes its
leading comma, so empty fields are never lost) and decoded by position, so
the whole parse runs in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field after its separating comma: a quoted field (doubled quotes
# inside, the closing quote optional, literal text after it up to the next
# comma) or an unquoted field up to the next comma.
RAW_FIELD = r',("(?:[^"]|"")*+(?:"[^,]*+)?|[^,]*+)'
# Inside of a quoted field, and the literal text after its closing quote.
QUOTED_BODY = r'^"((?:[^"]|"")*+)'
AFTER_CLOSING_QUOTE = r'(?s)^"(?:[^"]|"")*+"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_fields(line: Column | str) -> Column:
    """The fields of a line as written, quotes included, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(RAW_FIELD), 1)


def decode_field(raw: Column) -> Column:
    """The value of one raw field: unquoted, doubled quotes collapsed."""
    inner = F.replace(F.regexp_extract(raw, QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(raw, AFTER_CLOSING_QUOTE, 1)
    return F.when(raw.startswith('"'), F.concat(inner, tail)).otherwise(raw)


def field(fields: Column, position: int) -> Column:
    """Decoded field at 1-based ``position``, or null when the record is short."""
    return decode_field(F.try_element_at(fields, F.lit(position)))


def with_record_fields(df: DataFrame, line: str, names: list[str],
                       prefix: str = "", barrier: bool = False) -> DataFrame:
    """Add the decoded fields of ``line`` by position, and ``_fields``.

    Missing fields are null. Column names are ``prefix + name``. The cut
    array is computed in its own projection and the fields are read from it.
    Catalyst pushes a later filter below that projection and inlines what it
    refers to; when the filter tests decoded fields (not only the count),
    pass ``barrier`` to produce the array by a one-element generator, which
    filters cannot pass, so the cut still runs once per row.
    """
    raw = raw_fields(line)
    if barrier:
        cut = df.select("*", F.explode(F.array(raw)).alias("_raw_fields"))
    else:
        cut = df.withColumn("_raw_fields", raw)
    decoded = [field(F.col("_raw_fields"), i + 1).alias(prefix + n) for i, n in enumerate(names)]
    return cut.select(*df.columns, *decoded,
                      F.size("_raw_fields").alias("_fields"))


def null_if_empty(c: Column | str) -> Column:
    """Turn '' into null."""
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)
