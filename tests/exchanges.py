"""Inspect the scans and exchanges in a physical plan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame


def find_exchanges(df: DataFrame, kind: str = "Exchange") -> Iterator[Any]:
    """Yield the plan's shuffle exchanges, or its broadcasts with ``kind="BroadcastExchange"``."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == kind:
            yield node
        children = node.children()
        stack += map(children.apply, range(children.size()))


def find_scans(table_path: str, *dfs: DataFrame) -> list[Any]:
    """Return the Parquet scan nodes that read the table at ``table_path``."""
    leaves_per_plan = (
        df._jdf.queryExecution().sparkPlan().collectLeaves() for df in dfs
    )
    nodes = (
        leaves.apply(i) for leaves in leaves_per_plan for i in range(leaves.size())
    )
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [
        s
        for s in scans
        if s.relation().location().rootPaths().head().toString() == table_path
    ]


def get_exchanged_columns(*dfs: DataFrame, kind: str = "Exchange") -> set[str]:
    nodes = (node for df in dfs for node in find_exchanges(df, kind))
    return {name for node in nodes for name in node.schema().fieldNames()}
