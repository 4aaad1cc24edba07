"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.operators.frames import create_local_df

# Two synthetic languages that have some syllables in common.
SYLLABLES = {
    "north": "kra stu vel nok dri mi ta ul".split(),
    "south": "ño la bé si quo mi ta ra".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key bucket row rows ids count size score spans pii rank length host kept keep_id component_id "
    "representative copies digest toxic blocked suffix piece offset place rate _salt"
).split()


def prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None] = (), rows: Iterable = ()
) -> DataFrame:
    """Build a DataFrame from ``texts`` (IDs from 0) and (ID, text) ``rows``, adding columns to test name collisions."""
    records = [*enumerate(texts), *rows]
    return with_conflicting_columns(
        create_local_df(spark, records, "doc_id long, text string")
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def has_python_operator(plan: str) -> bool:
    return any(operator in plan for operator in ("Python", "Pandas", "Arrow"))
