"""Header normalisation: display labels to column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(label: Column) -> Column:
    """Turn a display label into a column name.

    The steps run in this order: lower-case; trim surrounding white space;
    delete every '(' and ')'; delete every ' %'; replace every ' - ' with '_';
    replace every remaining space with '_'. Accents, dots and bare hyphens
    stay, and runs of spaces are not collapsed, so ``'Taux (%)'`` gives
    ``taux`` while ``'Taux(%)'`` gives ``taux%``.
    """
    name = F.lower(label)
    name = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    name = F.regexp_replace(name, r"[()]", "")
    name = F.replace(name, F.lit(" %"), F.lit(""))
    name = F.replace(name, F.lit(" - "), F.lit("_"))
    return F.replace(name, F.lit(" "), F.lit("_"))
