"""Build export-line tables in tests from plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_lines(spark: SparkSession, text_by_snapshot: dict[int, list[str]]) -> DataFrame:
    rows = [
        (sid, i, line)
        for sid, lines in text_by_snapshot.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "snapshot_id bigint, line_no bigint, line string")


# The golden export: every value is invented. Code zone, Solde éch. and
# Taux (%) are extra columns that exercise projection, a dot in a label and
# the percent rule.
GOLDEN = [
    "Code zone;Région;Date - Heure;Thermique (MW);Nucléaire (MW);Eolien (MW);Solaire (MW);"
    "Hydraulique (MW);Pompage (MW);Bioénergies (MW);Solde éch. (MW);Taux (%)",
    "2;Bretagne;2024-01-01T00:00:00+01:00;80;;900;0;60;-5;40;1500;12.5",
    "1;Auvergne-Rhône-Alpes;2024-03-31T01:45:00+01:00;300;9000;200;0;3000;-400;100;-5000;3.1",
    "1;Auvergne-Rhône-Alpes;2024-03-31T03:00:00+02:00;310;9100;;5;3100;-450;100;-5100;",
    "1;Auvergne-Rhône-Alpes;2024-10-27T02:00:00+02:00;250;8800;150;-2;2500;-600;95;-4200;2.4",
    "1;Auvergne-Rhône-Alpes;2024-10-27T02:00:00+01:00;255;8800;160;0;2400;-610;95;-4100;2.6",
    "3;Provence-Alpes-Côte d'Azur;2024-12-31T23:45:00+01:00;;;;;;;;;",
    "2;Bretagne;2025-01-01T00:00:00+01:00;70;;800;0;50;0;38;1400;11.0",
]
