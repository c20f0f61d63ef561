"""Groups of linked documents, by work tables that are dropped once used."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from matchframe.llm.work_tables import WorkTables
from matchframe.operators import components


def connected_components(links: DataFrame, work: WorkTables, label: str) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every linked node of (a, b)."""
    steps = count()

    def persist(edges: DataFrame) -> DataFrame:
        step = next(steps)
        written = work.write(edges, f"{label}-{step}")
        if step:
            work.drop(f"{label}-{step - 1}")
        return written

    return components.connected_components(links, persist)
