"""JSON serialisation with settings pinned, so session defaults cannot change the bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Omit object keys whose value is null (null array elements stay), whatever the session says.
JSON_OPTIONS = {"ignoreNullFields": "true"}


def to_compact_json(c: Column) -> Column:
    """Compact JSON text of a struct: no spaces, null keys omitted, non-ASCII written as is."""
    return F.to_json(c, JSON_OPTIONS)


def pack_json(*columns: str) -> Column:
    """One JSON object holding the named columns, in the given order."""
    return to_compact_json(F.struct(*[F.col(c) for c in columns]))


def _without_escapes(document: Column) -> Column:
    """The document with each escaped backslash and quote replaced by a letter, so that every quote left delimits a text."""
    return F.replace(F.replace(document, F.lit("\\\\"), F.lit("x")), F.lit('\\"'), F.lit("x"))


def has_empty_text(document: Column) -> Column:
    """Whether any value of a JSON document, at any depth, is a text of length 0. Keys don't count."""
    return _without_escapes(document).rlike(r'""(?!\s*:)')


def has_null_element(document: Column) -> Column:
    """Whether any array of a JSON document, at any depth, holds null. Null values of objects don't count."""
    structure = F.regexp_replace(_without_escapes(document), '"[^"]*"', "x")
    return structure.rlike(r"[\[,]\s*null")
