"""Defaults shared by every job.

The regional production export names its columns with French display labels.
After header normalisation they become the names below; every operator takes
column names as parameters and falls back to these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Names produced by normalising the export's display labels (accents kept).
REGION_LABEL_NAME = "région"
TIME = "date_heure"
REGION = "region"
SECTOR = "filiere"
VALUE = "consommation"

# The seven production measures as they appear in a CSV export after header
# normalisation, in export order: thermal, nuclear, wind, solar, hydro,
# pumped storage, bioenergy.
CSV_MEASURES = (
    "thermique_mw",
    "nucléaire_mw",
    "eolien_mw",
    "solaire_mw",
    "hydraulique_mw",
    "pompage_mw",
    "bioénergies_mw",
)

# The same seven measures as named in the parquet exports (no accents).
PARQUET_MEASURES = (
    "thermique_mw",
    "nucleaire_mw",
    "eolien_mw",
    "solaire_mw",
    "hydraulique_mw",
    "pompage_mw",
    "bioenergies_mw",
)

# Sectors kept in the published table, in stacking order: wind, solar, hydro.
SECTORS = ("eolien_mw", "solaire_mw", "hydraulique_mw")

# Display labels of the nine columns a CSV export must provide, in the order
# the remote server writes them.
EXPORT_LABELS = (
    "Région",
    "Date - Heure",
    "Thermique (MW)",
    "Nucléaire (MW)",
    "Eolien (MW)",
    "Solaire (MW)",
    "Hydraulique (MW)",
    "Pompage (MW)",
    "Bioénergies (MW)",
)

# Names a CSV header must contain after normalisation.
REQUIRED_NAMES = (REGION_LABEL_NAME, TIME) + CSV_MEASURES

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a", "<NA>")

DEFAULT_REGION = "Auvergne-Rhône-Alpes"
DEFAULT_YEAR = 2024
DEFAULT_ZONE = "Europe/Berlin"
DELIMITER = ";"
NAMESPACE = "energy"
TABLE = "production_mix"
PUBLISHED_TABLE = f"{NAMESPACE}.{TABLE}"
INSERT_BATCH = 100_000

LONG_COLUMNS = (TIME, REGION, SECTOR, VALUE)
LONG_SCHEMA = "date_heure timestamp, region string, filiere string, consommation double"


@dataclass(frozen=True)
class ExportConfig:
    """Parameters of the export-to-long job; defaults match the daily download."""

    year: int = DEFAULT_YEAR
    zone: str = DEFAULT_ZONE
    delimiter: str = DELIMITER
    measures: tuple[str, ...] = CSV_MEASURES
    sectors: tuple[str, ...] = SECTORS
    required: tuple[str, ...] = REQUIRED_NAMES
    null_tokens: tuple[str, ...] = NULL_TOKENS
    table: str = PUBLISHED_TABLE
    sort_by: tuple[str, ...] = field(default=(REGION, TIME))
