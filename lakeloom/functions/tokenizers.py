"""The six tokenization rules used by the word counts.

Each function takes a string column holding one line and returns an
``array<string>`` column. All of them are built-in regular-expression
functions, so they run inside generated JVM code. The rules are not
interchangeable; the word counts document which one they use.

Java regular expressions treat ``\\w`` as ASCII only, so Unicode word
characters are written as the class ``[\\p{L}\\p{N}_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, numbers, underscore and apostrophe.
UNICODE_TOKEN = r"[\p{L}\p{N}_']+"
# Separators for the non-word split: runs of anything but letters, numbers, '_'.
NONWORD_SEPARATOR = r"[^\p{L}\p{N}_]+"
# Maximal runs of ASCII letters and apostrophe.
ASCII_TOKEN = r"[A-Za-z']+"
# First letter run of each piece between single spaces: a piece starts at the
# line start or right after a space, may open with non-letters, and the
# captured group is its first run of letters.
FIRST_LETTER_RUN = r"(?:^| )[^ \p{L}]*+(\p{L}+)"
# Maximal runs of characters other than ASCII whitespace
# (space, tab, LF, VT, FF, CR).
NON_WHITESPACE_RUN = r"[^ \t\n\x0B\f\r]+"
# A piece is kept by the cleansing rule when it holds an ASCII word character.
ASCII_WORD_CHAR = r"[A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_space(c: Column | str) -> Column:
    """Split at every single space, keeping empty pieces and punctuation."""
    return F.split(_col(c), " ", -1)


def tokenize_letters(c: Column | str) -> Column:
    """First run of Unicode letters of every space-separated piece.

    Pieces without a letter contribute nothing, so no word is empty.
    """
    return F.regexp_extract_all(_col(c), F.lit(FIRST_LETTER_RUN), 1)


def tokenize_unicode(c: Column | str) -> Column:
    """Runs of Unicode letters, numbers, underscore and apostrophe."""
    return F.regexp_extract_all(_col(c), F.lit(UNICODE_TOKEN), 0)


def tokenize_nonword(c: Column | str) -> Column:
    """Split at runs of non-word characters, keeping empty end pieces."""
    return F.split(_col(c), NONWORD_SEPARATOR, -1)


def tokenize_ascii(c: Column | str) -> Column:
    """Runs of ASCII letters and apostrophe; accented letters separate."""
    return F.regexp_extract_all(_col(c), F.lit(ASCII_TOKEN), 0)


def tokenize_cleansed(c: Column | str) -> Column:
    """Whitespace split, lower-cased, keeping pieces with an ASCII word char."""
    pieces = F.regexp_extract_all(_col(c), F.lit(NON_WHITESPACE_RUN), 0)
    lowered = F.transform(pieces, F.lower)
    return F.filter(lowered, lambda p: p.rlike(ASCII_WORD_CHAR))


TOKENIZERS = {
    "space": tokenize_space,
    "letters": tokenize_letters,
    "unicode": tokenize_unicode,
    "nonword": tokenize_nonword,
    "ascii": tokenize_ascii,
    "cleansed": tokenize_cleansed,
}
