"""Inclusive range screens over typed columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bounds = Mapping[str, tuple[float | None, float | None]]


def bound_terms(bounds: Bounds) -> list[tuple[str, Column]]:
    """One predicate per bounded column, in configured order.

    A None bound is open; 0 is a real bound. An entry with both bounds open is
    dropped before its name is resolved, so it may name any column.
    """
    terms = []
    for name, (lo, hi) in bounds.items():
        if lo is None and hi is None:
            continue
        c = F.col(name)
        term = None
        if lo is not None:
            term = c >= F.lit(lo)
        if hi is not None:
            upper = c <= F.lit(hi)
            term = upper if term is None else term & upper
        terms.append((name, term))
    return terms


def screen_predicate(bounds: Bounds) -> Column:
    terms = [t for _, t in bound_terms(bounds)]
    if not terms:
        return F.lit(True)
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def range_screen(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows that satisfy every bound. A NULL value fails any bound on it."""
    return df.where(F.coalesce(screen_predicate(bounds), F.lit(False)))


def screen_funnel_counts(df: DataFrame, bounds: Bounds, group_by: list[str]) -> DataFrame:
    """Per group, how many rows survive each bound in turn (one partial aggregate)."""
    aggs = [F.count(F.lit(1)).alias("funds")]
    passed = F.lit(True)
    for name, term in bound_terms(bounds):
        passed = passed & F.coalesce(term, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"after_{name}"))
    return df.groupBy(*group_by).agg(*aggs)
