"""Controlled vocabularies and the recodes that apply them.

A vocabulary maps each cleaned token to its meaning. ``recode`` compiles it to a single
``CASE WHEN ... IN (...)`` expression, so it runs in generated code like any other built-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirecord.functions.text import ANSWER_ACCENTS, STATUS_ACCENTS, fold_accents

# Administrative gender: raw codes (compared after trim and upper-case) for each output value.
GENDER_CODES: Mapping[str, Sequence[str]] = {
    "male": ("M", "H", "HOMME", "MALE", "1"),
    "female": ("F", "FEMME", "FEMALE", "2"),
}
GENDER_UNKNOWN = "unknown"

# Research objection answers (compared after trim, upper-case and accent folding):
# True means the patient objects to research use; False means they do not.
OPT_OUT_TOKENS: Mapping[bool, Sequence[str]] = {
    True: ("O", "OUI", "TRUE", "1", "OPPOSE"),
    False: ("N", "NON", "FALSE", "0"),
}

# Identifier lifecycle statuses, after cleaning.
STATUS_ACTIVE = "ACTIF"
STATUS_RETIRED = "DEPRECIE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, vocabulary: Mapping, default=None) -> Column:
    """Map tokens to meanings; tokens outside the vocabulary (and null) get ``default``."""
    c = _col(c)
    expr = None
    for meaning, tokens in vocabulary.items():
        cond = c.isin(*tokens)
        expr = F.when(cond, F.lit(meaning)) if expr is None else expr.when(cond, F.lit(meaning))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def normalize_status(c: Column | str) -> Column:
    """Trim, upper-case, then fold É È Ê Ë to E: `` déprécié `` and ``DÉPRÉCIÉ`` give ``DEPRECIE``."""
    return fold_accents(F.upper(F.trim(_col(c))), STATUS_ACCENTS)


def recode_gender(c: Column | str) -> Column:
    """Raw gender code to ``male``, ``female`` or ``unknown`` (never null; no accent folding)."""
    return recode(F.upper(F.trim(_col(c))), GENDER_CODES, GENDER_UNKNOWN)


def opt_out_token(c: Column | str) -> Column:
    """The answer as kept for audit: outer spaces removed, nothing else changed."""
    return F.trim(_col(c))


def opt_out_flag(c: Column | str) -> Column:
    """Three-valued objection flag. Unknown answers give null, which must never be read as consent."""
    cleaned = fold_accents(F.upper(F.trim(_col(c))), ANSWER_ACCENTS)
    return recode(cleaned, OPT_OUT_TOKENS).cast("boolean")
