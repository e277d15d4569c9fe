"""Column profiles and duplicate measures for raw extracts.

Profiles unpivot a table into (column, value) pairs and count each distinct pair once, with
map-side combining; rule checks then run once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Windows-1252 characters at byte values 0x80-0x9F, listed in byte order. The five undefined
# bytes (0x81, 0x8D, 0x8F, 0x90, 0x9D) have no character and are left out with their bytes.
CP1252_HIGH_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
CP1252_HIGH_BYTES = (0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x8B, 0x8C, 0x8E,
                     0x91, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B, 0x9C, 0x9E, 0x9F)


def value_counts(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """``table_name, column_name, value, n``: occurrences of each raw value per column (nulls too)."""
    long = df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("table_name", F.lit(table)).select("table_name", "column_name", "value", "n"))


def duplicate_measures(df: DataFrame, table: str) -> DataFrame:
    """One row: total, distinct and repeated rows of ``df``, nulls equal to nulls."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") >= 2).alias("repeated_groups"),
    ).select(F.lit(table).alias("table_name"), F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
             "distinct_rows", "repeated_groups",
             (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"))


def repair_double_encoding(c: Column) -> Column:
    """The text whose UTF-8 bytes, read as Windows-1252, give ``c``; null when there is none.

    ``Ã©`` gives ``é``. Works on bytes with built-ins: Windows-1252 characters are mapped back to
    their byte values, the result is encoded as ISO-8859-1, and the bytes must be valid UTF-8.
    Values holding characters Windows-1252 cannot produce are left alone.
    """
    latin_stand_ins = "".join(chr(b) for b in CP1252_HIGH_BYTES)
    cp1252_only = r"^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}" + CP1252_HIGH_CHARS + r"]*$"
    as_bytes = F.encode(F.translate(c, CP1252_HIGH_CHARS, latin_stand_ins), "ISO-8859-1")
    repaired = F.try_validate_utf8(as_bytes.cast("string"))
    return F.when(c.rlike(cp1252_only), repaired)


def repair_columns(df: DataFrame, columns: Sequence[str], flag: str = "repaired_columns") -> DataFrame:
    """Repair double-encoded text in ``columns`` row by row, keeping an audit trail.

    Each repaired column keeps its raw value in ``<column>_raw``; ``flag`` lists the columns
    that were changed on that row (empty when none), so repaired rows can be reviewed.
    """
    out = df
    changed = []
    for c in columns:
        fixed = repair_double_encoding(F.col(c))
        was_changed = fixed.isNotNull() & (fixed != F.col(c))
        out = out.withColumn(f"{c}_raw", F.col(c)).withColumn(c, F.when(was_changed, fixed).otherwise(F.col(c)))
        changed.append(F.when(F.col(f"{c}_raw").isNotNull() & (F.col(c) != F.col(f"{c}_raw")), F.lit(c)))
    return out.withColumn(flag, F.filter(F.array(*changed), lambda x: x.isNotNull()))
