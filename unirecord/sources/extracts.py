"""The four raw extracts of the patient identity systems, as declared all-text tables.

Every business column is nullable text exactly as exported; only ``loaded_at`` (the landing
time) is typed. Readers select the declared columns, so Spark prunes everything else at the
scan, and they fail early when a required column is absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unirecord.sources.csvrecords import read_csv_records

LANDED_AT = "loaded_at"


class MissingColumnError(ValueError):
    """Raised when an extract lacks a column the jobs cannot do without."""


@dataclass(frozen=True)
class Extract:
    """One raw extract: its table name, text columns in export order, and required columns."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    def schema(self, with_landing_time: bool = True) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.columns]
        if with_landing_time:
            fields.append(T.StructField(LANDED_AT, T.TimestampType(), True))
        return T.StructType(fields)

    @property
    def optional(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.required)


# Identity records. `_c8` is the empty column produced by a trailing comma in the export.
PATIENT_RECORDS = Extract(
    "patient_records",
    ("ipp", "nom_naissance", "nom_usuel", "prenoms", "date_naissance", "sexe",
     "date_deces", "date_fin_validite", "_c8"),
    required=("ipp", "date_fin_validite"),
)
# Identifier lifecycle: status of each id and the id a retired one was merged into.
IPP_LIFECYCLE = Extract(
    "ipp_lifecycle",
    ("ipp", "statut", "ipp_principal", "date_modification"),
    required=("ipp", "statut", "ipp_principal"),
)
# Address periods (type-2 history).
ADDRESS_HISTORY = Extract(
    "address_history",
    ("ipp", "ligne_adresse", "code_postal", "ville", "pays", "type_adresse", "date_debut",
     "date_fin"),
    required=("ipp", "date_fin"),
)
# Research objection decisions (event history).
RESEARCH_OPTOUTS = Extract(
    "research_optouts",
    ("ipp", "opposition", "date_recueil"),
    required=("ipp", "opposition"),
)

EXTRACTS: dict[str, Extract] = {
    e.name: e for e in (PATIENT_RECORDS, IPP_LIFECYCLE, ADDRESS_HISTORY, RESEARCH_OPTOUTS)
}


def require_columns(df: DataFrame, required, table: str = "input") -> DataFrame:
    """Fail with a clear message when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: required column(s) missing: {', '.join(missing)}")
    return df


def conform(df: DataFrame, extract: Extract) -> DataFrame:
    """Select the declared columns that are present, typed as declared.

    Optional columns the source did not send are left out (operators supply typed defaults);
    required ones must be there.
    """
    require_columns(df, extract.required, extract.name)
    schema = extract.schema()
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]
    return df.select(*cols)


def read_extract(spark: SparkSession, folder: str, extract: Extract | str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` conformed to the declared all-text schema.

    Optional columns that the source did not send are null.
    """
    if isinstance(extract, str):
        extract = EXTRACTS[extract]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{extract.name}.parquet")
    absent = {c: F.lit(None).cast("string") for c in extract.optional if c not in df.columns}
    return conform(df.withColumns(absent) if absent else df, extract)


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four extracts of a folder, by table name."""
    return {name: read_extract(spark, folder, e) for name, e in EXTRACTS.items()}


CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    # Inner quotes are doubled in the exports; the default backslash escape would split
    # quoted JSON arrays across columns.
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quoted value may hold a line break.
    "multiLine": "true",
}


def read_csv_extract(spark: SparkSession, path: str, extract: Extract | str) -> DataFrame:
    """Read a raw comma-separated extract with a header into all-text columns.

    The header is checked first, so a missing required column fails the read instead of
    silently shifting values. Empty fields read as null; spaces and the text ``NULL`` survive.
    A trailing comma on every line yields one extra, all-null column named ``_c<N>``.
    Large files are read by several tasks, even where quoted values hold line breaks.
    """
    if isinstance(extract, str):
        extract = EXTRACTS[extract]
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    require_columns_in = [c for c in extract.required if c not in header]
    if require_columns_in:
        raise MissingColumnError(
            f"{extract.name}: required column(s) missing: {', '.join(require_columns_in)}")
    # Every column of the file is text; names come from the header (blank names become _cN).
    names = [h if h else f"_c{i}" for i, h in enumerate(header)]
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine")}
    return read_csv_records(spark, path).select(F.from_csv("record", schema, options).alias("row")).select("row.*")
