"""Decoding message payloads and object-arrival notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(data: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms, surrogates
    and stray continuation bytes are not); an empty payload is valid."""
    return F.is_valid_utf8(_col(data).cast("string"))


def decode_utf8(data: Column | str) -> Column:
    """The payload as text, or null when it is not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def decode_utf8_strict(data: Column | str) -> Column:
    """The payload as text; an invalid payload fails the job."""
    return F.validate_utf8(_col(data).cast("string"))


def notification_document(data: Column | str) -> Column:
    """Base64 text holding UTF-8 JSON, parsed to a variant.

    Null when the text is not base64, the bytes are not UTF-8 or the JSON
    does not parse. Keep the result in its own column so it is parsed once
    per row, then read members with ``string_member``.
    """
    raw = F.try_to_binary(_col(data), F.lit("base64"))
    return F.try_parse_json(decode_utf8(raw))


def is_json_object(doc: Column | str) -> Column:
    """True when a parsed document is a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(_col(doc)), F.lit("OBJECT")),
                      F.lit(False))


def string_member(doc: Column | str, name: str) -> Column:
    """A top-level member of a JSON object when it is a string, else null."""
    member = F.variant_get(_col(doc), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING",
                  F.variant_get(_col(doc), f"$.{name}", "string"))


def object_uri(bucket: Column | str, name: Column | str, scheme: str = "gs") -> Column:
    """``scheme://bucket/name`` without any escaping."""
    return F.concat(F.lit(f"{scheme}://"), _col(bucket), F.lit("/"), _col(name))
