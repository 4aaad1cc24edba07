"""Column expressions for Brazilian regions and geographic units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cartilha.schema import SnapshotSpec

COUNTRY = "BR"

# Brazil's five regions and their state codes.
REGIONS = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}


def region_of(state: Column) -> Column:
    """Map a cleaned state code to its region, or null if the code is unknown."""
    return coalesce(
        *(when(state.isin(*states), region) for region, states in REGIONS.items())
    )


def geographic_unit(spec: SnapshotSpec) -> Column:
    """Return the table's geographic unit column: a municipality, a state or the country."""
    return (col(spec.place) if spec.place else lit(COUNTRY)).alias("unit")
