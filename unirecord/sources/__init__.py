"""Declared schemas for the raw extracts, readers, and the output sinks."""

from unirecord.sources.extracts import (
    ADDRESS_HISTORY,
    EXTRACTS,
    IPP_LIFECYCLE,
    PATIENT_RECORDS,
    RESEARCH_OPTOUTS,
    Extract,
    MissingColumnError,
    read_csv_extract,
    read_extract,
    read_extracts,
    require_columns,
)

__all__ = [
    "ADDRESS_HISTORY",
    "EXTRACTS",
    "IPP_LIFECYCLE",
    "PATIENT_RECORDS",
    "RESEARCH_OPTOUTS",
    "Extract",
    "MissingColumnError",
    "read_csv_extract",
    "read_extract",
    "read_extracts",
    "require_columns",
]
