"""Text cleaning rules for raw extract values.

Spark's ``trim`` removes only U+0020, which is the rule the extracts need: tabs and
no-break spaces are content, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case accented letters folded to their base letter, for status codes.
STATUS_ACCENTS = ("ÉÈÊË", "EEEE")
# Wider folding used for free-text answers such as research objection tokens.
ANSWER_ACCENTS = ("ÉÈÊËÀÂÄÔÖÙÛÜÎÏÇ", "EEEEAAAOOUUUIIC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty, or the text ``NULL`` in any case once trimmed.

    Never null itself, so it can be used directly in filters and sort keys.
    """
    c = _col(c)
    return c.isNull() | F.upper(F.trim(c)).isin("", "NULL")


def blank_to_null(c: Column | str) -> Column:
    """Null for blank values (see :func:`is_blank`), otherwise the trimmed text.

    Only outer spaces are removed; case, accents and inner spaces are kept, so applying the
    rule twice changes nothing.
    """
    c = _col(c)
    return F.when(~is_blank(c), F.trim(c))


def fold_accents(c: Column | str, table: tuple[str, str] = STATUS_ACCENTS) -> Column:
    """Replace each character of ``table[0]`` by the character at the same place in ``table[1]``."""
    return F.translate(_col(c), table[0], table[1])


def normalize_family_name(c: Column | str) -> Column:
    """Trim outer spaces and upper-case by full Unicode rules (``é`` -> ``É``, ``ß`` -> ``SS``)."""
    return F.upper(F.trim(_col(c)))


def flatten_given_names(c: Column | str) -> Column:
    """Delete every ``[``, ``]`` and double quote, then trim outer spaces.

    This is deliberately text deletion, not JSON parsing: ``["Lou ","Ma"]`` gives ``Lou ,Ma``
    and an empty array gives the empty string. Cut-off arrays are cleaned the same way.
    """
    return F.trim(F.translate(_col(c), '[]"', ""))


def descending_text_key(c: Column | str) -> Column:
    """A text whose ascending order is the descending UTF-8 byte order of ``c``.

    Each hex digit of the UTF-8 bytes is complemented and a terminator above every digit is
    appended, so a longer text sharing a prefix sorts first, as it does in descending order.
    Lets a ``min`` over a struct express mixed ascending and descending text orders.
    """
    hexed = F.hex(F.encode(_col(c), "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
