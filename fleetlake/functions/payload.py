"""Schema-on-read access to the JSON payload of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_variant(data: Column | str, strict: bool = True) -> Column:
    """The payload as a VARIANT.

    ``data`` holds JSON text that is either the payload object itself or a JSON
    string whose content is the payload; both give the same variant.  With
    ``strict`` malformed JSON raises, otherwise it gives NULL.
    """
    data = _col(data)
    parse = F.parse_json if strict else F.try_parse_json
    outer = parse(data)
    inner = parse(F.variant_get(outer, "$", "string") if strict
                  else F.try_variant_get(outer, "$", "string"))
    return F.when(F.ltrim(data, F.lit(" \t\r\n")).startswith('"'), inner).otherwise(outer)


def payload_field(payload: Column | str, path: str, type_name: str, strict: bool = True) -> Column:
    """A field of the payload by JSON path, cast to ``type_name``; NULL if absent.

    Field names are case-sensitive.  With ``strict`` a value that cannot be cast
    (a time or number text that does not parse) raises.
    """
    getter = F.variant_get if strict else F.try_variant_get
    return getter(_col(payload), path, type_name)
