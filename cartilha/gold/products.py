"""Gold product definitions, expressed as transformations of Silver tables.

Silver keys are unique and students are aggregated before the dimension join, so no join here has a
skewed key. There are no broadcast hints: every input grows with the data, and Spark picks the join
strategy from its size statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    when,
)

from cartilha.functions.indicators import (
    STATUS_PENDING,
    STATUS_NO_TARGET,
    is_present,
    is_yes,
    percent,
    round_mean,
    target_for,
    target_status,
    two_decimals,
)
from cartilha.operators.frames import make_struct, explode_records
from cartilha.operators.versions import latest_by
from cartilha.schema import (
    DIRECTORY_FIELDS,
    NETWORK_YEAR_KEY,
    PARTICIPATION,
    RATE,
    TARGET_COLUMNS,
)
from cartilha.silver.tables import DIMENSION, with_location
from cartilha.sources.dataset import Tables

INDICATOR = "indicador_municipio"
MONITOR = "monitoramento_stream"

MONITOR_COUNTS = ("alunos_recebidos", "alunos_presentes")
MONITOR_METRICS = (
    *MONITOR_COUNTS,
    "taxa_alfabetizacao_amostra",
    "media_proficiencia",
    "ultimo_evento",
)
_LOCATION_COLUMNS = ("nome_municipio", "sigla_uf", "regiao")


def with_gap_and_status(
    df: DataFrame, rate_col: str, target_col: str, *fallback_statuses: str
) -> DataFrame:
    """Add ``gap_meta_pp`` and ``status_meta``. ``fallback_statuses`` are passed to ``target_status``."""
    return df.withColumns(
        {
            "gap_meta_pp": two_decimals(col(rate_col) - col(target_col)),
            "status_meta": target_status(
                col(rate_col), col(target_col), *fallback_statuses
            ),
        }
    )


def unpivot_targets(targets: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the seven target columns into ``ano_meta`` and ``meta`` rows, keeping null targets."""
    records = (
        make_struct(ano_meta=lit(year), meta=col(column))
        for year, column in TARGET_COLUMNS.items()
    )
    return targets.select(*id_columns, explode_records(records))


def get_latest_targets(targets: DataFrame) -> DataFrame:
    """Return the latest targets for each municipality and school network."""
    return latest_by(targets, ("id_municipio", "rede"), ("ano",))


def municipal_indicator(
    results: DataFrame, targets: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Join each municipal result to the target for the same year, and add the gap and status."""
    location_cols = [
        column for column in DIRECTORY_FIELDS[1:] if column in dimension.columns
    ]
    target_cols = ("meta_ano", "nivel_alfabetizacao", PARTICIPATION)
    year_targets_df = targets.withColumn("meta_ano", target_for(col("ano"))).select(
        *NETWORK_YEAR_KEY, *target_cols
    )
    df = with_location(
        results.join(year_targets_df, list(NETWORK_YEAR_KEY), "left"),
        dimension,
        *location_cols,
    )
    df = df.select(
        "ano",
        "id_municipio",
        *location_cols,
        "serie",
        "rede",
        RATE,
        "media_portugues",
        *target_cols,
    )
    return with_gap_and_status(df, RATE, "meta_ano", STATUS_NO_TARGET)


def municipal_horizon(
    results: DataFrame, targets: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Unpivot the latest targets through 2030 and join each to that year's results for every grade, if available."""
    year_targets_df = unpivot_targets(
        with_location(get_latest_targets(targets), dimension, *_LOCATION_COLUMNS),
        ("id_municipio", *_LOCATION_COLUMNS, "rede"),
    )
    actuals_df = results.select(
        col("ano").alias("ano_meta"),
        "id_municipio",
        "rede",
        col(RATE).alias("resultado"),
    )
    df = year_targets_df.join(actuals_df, ["ano_meta", "id_municipio", "rede"], "left")
    df = df.select(
        "ano_meta", "id_municipio", *_LOCATION_COLUMNS, "rede", "meta", "resultado"
    )
    return with_gap_and_status(df, "resultado", "meta", STATUS_PENDING)


def municipal_evolution(
    results: DataFrame, dimension: DataFrame, by_grade: bool = False
) -> DataFrame:
    """Return each municipal rate with the previous rate and the change in percentage points.

    By default, as in the published table, a network's results share one window ordered by year and grade.
    ``by_grade`` also partitions the window by grade and adds ``serie`` to the output.
    """
    group_cols = ("serie", "rede") if by_grade else ("rede",)
    window = Window.partitionBy("id_municipio", *group_cols).orderBy(
        asc_nulls_last("ano"), asc_nulls_last("serie")
    )
    df = with_location(
        results.withColumn("taxa_ano_anterior", lag(RATE).over(window)),
        dimension,
        *_LOCATION_COLUMNS,
    )
    change = two_decimals(col(RATE) - col("taxa_ano_anterior")).alias(
        "variacao_anual_pp"
    )
    return df.select(
        "ano",
        "id_municipio",
        *_LOCATION_COLUMNS,
        *group_cols,
        RATE,
        "taxa_ano_anterior",
        change,
    )


def state_summary(
    results: DataFrame, targets: DataFrame, target_years: Iterable[int] = (2024,)
) -> DataFrame:
    """Return each state result with its participation and, for ``target_years``, its gap to the target."""
    join_keys = ["ano", "sigla_uf", "rede"]
    year_targets_df = targets.select(
        *join_keys,
        PARTICIPATION,
        target_for(col("ano"), target_years).alias("meta_ano"),
    )
    df = results.select(*join_keys, RATE, "media_portugues").join(
        year_targets_df, join_keys, "left"
    )
    return df.withColumn("gap_meta_pp", two_decimals(col(RATE) - col("meta_ano")))


def compute_monitor_metrics(students: DataFrame) -> DataFrame:
    """Aggregate volume, attendance, literacy rate, mean score and last event time by municipality, network and year."""
    present_count = count_if(is_present())
    return students.groupBy(*NETWORK_YEAR_KEY).agg(
        count("*").alias("alunos_recebidos"),
        present_count.alias("alunos_presentes"),
        two_decimals(percent(count_if(is_yes("alfabetizado")), present_count)).alias(
            "taxa_alfabetizacao_amostra"
        ),
        round_mean(avg(when(is_present(), col("proficiencia")))).alias(
            "media_proficiencia"
        ),
        F.max("event_ts").alias("ultimo_evento"),
    )


def enrich_monitor_metrics(metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the municipality name and state to the monitor metrics."""
    df = with_location(metrics, dimension, "nome_municipio", "sigla_uf")
    return df.select(
        "ano", "id_municipio", "nome_municipio", "sigla_uf", "rede", *MONITOR_METRICS
    )


def student_monitor(students: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summarize the student records received so far by municipality, school network and year."""
    return enrich_monitor_metrics(compute_monitor_metrics(students), dimension)


@dataclass(frozen=True)
class Product:
    """A Gold table definition: its transformation, Silver inputs and declared grain (year column first)."""

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    grain: tuple[str, ...]
    clustering: tuple[str, ...] = ("sigla_uf", "id_municipio", "rede")

    @property
    def year(self) -> str:
        return self.grain[0]


_MUNICIPAL_INPUTS = ("municipio", "meta_municipio", DIMENSION)

PRODUCTS = {
    INDICATOR: Product(
        municipal_indicator, _MUNICIPAL_INPUTS, ("ano", "id_municipio", "serie", "rede")
    ),
    "meta_resultado_municipio": Product(
        municipal_horizon, _MUNICIPAL_INPUTS, ("ano_meta", "id_municipio", "rede")
    ),
    "evolucao_municipio": Product(
        municipal_evolution, ("municipio", DIMENSION), NETWORK_YEAR_KEY
    ),
    "resumo_uf": Product(
        state_summary,
        ("uf", "meta_uf"),
        ("ano", "sigla_uf", "rede"),
        ("sigla_uf", "rede"),
    ),
    MONITOR: Product(student_monitor, ("alunos", DIMENSION), NETWORK_YEAR_KEY),
}


@dataclass(frozen=True)
class GoldView:
    """A table source that computes Gold products from Silver on demand."""

    silver: Tables

    def read(self, name: str) -> DataFrame:
        product = PRODUCTS[name]
        return product.plan(*map(self.silver.read, product.inputs))
