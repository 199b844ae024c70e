"""Readers of the landed report feeds and writers of the tables built from them."""

from casestar.sources.landing import (
    file_catalog,
    ingest_new_files,
    land_raw_reports,
    report_manifest,
)
from casestar.sources.reports import (
    bind_layouts,
    harmonize_layouts,
    scan_report_range,
    scan_reports_positional,
)

__all__ = [
    "bind_layouts",
    "file_catalog",
    "harmonize_layouts",
    "ingest_new_files",
    "land_raw_reports",
    "report_manifest",
    "scan_report_range",
    "scan_reports_positional",
]
