"""Every query of the library by name. A query takes a session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import queries as analytics
from cartilha.bronze import queries as bronze
from cartilha.gold import queries as gold
from cartilha.models import queries as models
from cartilha.plans import queries as plans
from cartilha.quality import queries as quality
from cartilha.silver import queries as silver
from cartilha.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, bronze, silver, gold, quality, streaming, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
