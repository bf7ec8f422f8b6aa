"""Gaussian AHP multi-criteria ranking.

Each criterion is weighted by its coefficient of variation over the rows being
ranked (sample standard deviation over the signed mean), normalised so the
weights sum to one; a row's score is the weighted sum of its criterion values.
By default the raw values are scored and directions are ignored, as the shipped
ranking does; ``normalize=True`` first scales benefit criteria by their maximum
and cost criteria by their minimum.

Statistics are one aggregate per group, joined back on the group keys. Without
groups they are scalar subqueries over one partial-then-final aggregate, so the
plan never gathers the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.latest import global_row_number
from fundlens.settings import CRITERIA, RANKING_LIMIT

Criteria = Mapping[str, int]


def decision_matrix(df: DataFrame, criteria: Criteria = CRITERIA, keys: Sequence[str] = ()) -> DataFrame:
    """The key columns followed by the criteria in configured order, as doubles."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in criteria])


def _attach(df: DataFrame, stats: DataFrame, group_by: Sequence[str]) -> DataFrame:
    if group_by:
        # One row per group; Spark sizes it at run time and broadcasts it when small.
        return df.join(stats, list(group_by), "left")
    # A single row: one scalar subquery returns all statistics, so no join is planned.
    row = stats.select(F.struct(*stats.columns)).scalar()
    return df.select("*", row.alias("_stats")).select(*df.columns, *[F.col("_stats")[c].alias(c) for c in stats.columns])


def normalize_criteria(
    df: DataFrame, criteria: Criteria = CRITERIA, group_by: Sequence[str] = ()
) -> DataFrame:
    """Benefit (direction > 0): x / max. Cost (< 0): min / x. Zero: unchanged.

    A zero divisor gives NULL. Statistics are over the rows of each group.
    """
    aggs = []
    for c, d in criteria.items():
        if d > 0:
            aggs.append(F.max(c).alias(f"_best_{c}"))
        elif d < 0:
            aggs.append(F.min(c).alias(f"_best_{c}"))
    if not aggs:
        return df
    stats = df.groupBy(*group_by).agg(*aggs)
    joined = _attach(df, stats, group_by)
    out = []
    for c in df.columns:
        if c in criteria and criteria[c] > 0:
            out.append(F.try_divide(F.col(c), F.col(f"_best_{c}")).alias(c))
        elif c in criteria and criteria[c] < 0:
            out.append(F.try_divide(F.col(f"_best_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def factor_exprs(criteria: Sequence[str]) -> list[Column]:
    """Coefficient of variation per criterion: NULL with < 2 values or a zero mean."""
    return [F.try_divide(F.stddev_samp(c), F.avg(c)).alias(c) for c in criteria]


def gaussian_factors(
    df: DataFrame, criteria: Sequence[str] = tuple(CRITERIA), group_by: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*group_by).agg(*factor_exprs(criteria))


def weight_exprs(criteria: Sequence[str], prefix: str = "") -> list[Column]:
    """Factor / sum of factors, signs kept; all NULL if any factor is NULL or the sum is 0."""
    total = None
    for c in criteria:
        total = F.col(f"{prefix}{c}") if total is None else total + F.col(f"{prefix}{c}")
    return [F.try_divide(F.col(f"{prefix}{c}"), F.nullif(total, F.lit(0.0))).alias(c) for c in criteria]


def criterion_weights(
    factors: DataFrame, criteria: Sequence[str] = tuple(CRITERIA), group_by: Sequence[str] = ()
) -> DataFrame:
    return factors.select(*group_by, *weight_exprs(criteria))


def score_expr(criteria: Sequence[str], weight_prefix: str) -> Column:
    """Sum of weight x value, a NULL product counting as 0."""
    total = None
    for c in criteria:
        term = F.coalesce(F.col(c) * F.col(f"{weight_prefix}{c}"), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def weighted_score(
    matrix: DataFrame,
    weights: DataFrame,
    criteria: Sequence[str] = tuple(CRITERIA),
    group_by: Sequence[str] = (),
    name: str = "score",
) -> DataFrame:
    """Append ``score`` to each row of ``matrix`` given the weights of its group."""
    renamed = weights.select(*group_by, *[F.col(c).alias(f"_w_{c}") for c in criteria])
    joined = _attach(matrix, renamed, group_by)
    return joined.select(*matrix.columns, score_expr(criteria, "_w_").alias(name))


def gaussian_ahp_scores(
    df: DataFrame,
    criteria: Criteria = CRITERIA,
    group_by: Sequence[str] = (),
    normalize: bool = False,
) -> DataFrame:
    """Every row of ``df`` with its ``score``; original column values are kept."""
    names = list(criteria)
    matrix = df.select(
        *df.columns, *[F.col(c).cast("double").alias(f"_v_{c}") for c in names]
    )
    value_criteria = {f"_v_{c}": d for c, d in criteria.items()}
    if normalize:
        matrix = normalize_criteria(matrix, value_criteria, group_by)
    value_names = list(value_criteria)
    factors = matrix.groupBy(*group_by).agg(
        *[F.try_divide(F.stddev_samp(v), F.avg(v)).alias(f"_f_{c}") for c, v in zip(names, value_names)]
    )
    weights = factors.select(*group_by, *[e.alias(f"_w_{c}") for e, c in zip(weight_exprs(names, "_f_"), names)])
    joined = _attach(matrix, weights, group_by)
    total = None
    for c, v in zip(names, value_names):
        term = F.coalesce(F.col(v) * F.col(f"_w_{c}"), F.lit(0.0))
        total = term if total is None else total + term
    return joined.select(*df.columns, total.alias("score"))


def rank_order(tiebreak: Sequence[str] = ("symbol", "category")) -> list[Column]:
    return [F.col("score").desc(), *[F.col(c).asc() for c in tiebreak]]


def top_k(
    scored: DataFrame,
    limit: int | None = RANKING_LIMIT,
    tiebreak: Sequence[str] = ("symbol", "category"),
) -> DataFrame:
    """The ``limit`` highest scores; each task keeps only its own top rows."""
    if limit is not None and limit < 0:
        raise ValueError("limit must be non-negative")
    ordered = scored.orderBy(*rank_order(tiebreak))
    return ordered if limit is None else ordered.limit(limit)


def ordinal_rank(
    scored: DataFrame,
    limit: int | None = RANKING_LIMIT,
    group_by: Sequence[str] = (),
    tiebreak: Sequence[str] = ("symbol", "category"),
    name: str = "rank",
) -> DataFrame:
    """Number rows 1..n by score (ties broken by ``tiebreak``) and keep rank <= limit.

    Globally with a limit, the top rows are taken first and only they are
    numbered. Without a limit, numbering is distributed (range partitions plus
    offsets). Per group, a window numbers rows and the rank filter is pushed
    below the shuffle as a partial per-group limit.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be non-negative")
    order = rank_order(tiebreak)
    if group_by:
        w = Window.partitionBy(*group_by).orderBy(*order)
        ranked = scored.withColumn(name, F.row_number().over(w).cast("bigint"))
        return ranked if limit is None else ranked.where(F.col(name) <= limit)
    if limit is None:
        return global_row_number(scored, order, name)
    top = scored.orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this window.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def gaussian_ahp_rank(
    df: DataFrame,
    criteria: Criteria = CRITERIA,
    limit: int | None = RANKING_LIMIT,
    normalize: bool = False,
    group_by: Sequence[str] = (),
    tiebreak: Sequence[str] = ("symbol", "category"),
) -> DataFrame:
    """Score with Gaussian AHP, then keep the top ``limit`` with ``score`` and ``rank``."""
    scored = gaussian_ahp_scores(df, criteria, group_by, normalize)
    return ordinal_rank(scored, limit, group_by, tiebreak)
