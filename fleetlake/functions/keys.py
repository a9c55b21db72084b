"""Deterministic surrogate keys.

A key is the lowercase hex MD5 of its parts joined by ``-``.  Each part is
rendered as text in a fixed way so the same values always give the same key,
on any engine that follows the same rules:

* strings as they are;
* timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``;
* coordinates rounded to 7 decimals with all 7 written (``48.1233160``);
* NULL as the placeholder below, because ``concat_ws`` would skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a key.
NULL_TOKEN = "_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """A timestamp as key text, to the microsecond."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def coordinate_text(c: Column | str) -> Column:
    """A double rounded to 7 decimals, all 7 written."""
    return _col(c).cast("decimal(18,7)").cast("string")


def surrogate_key(*parts: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """MD5 key over parts already rendered as text (see the helpers above)."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(null_token)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
