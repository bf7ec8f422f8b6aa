"""Which settings drive the weekly shortlist: each bound and each criterion left out in turn."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import coerce_columns
from fundlens.operators.ranking import ordinal_rank, weight_exprs
from fundlens.operators.screening import bound_terms
from fundlens.plans.fundamentals import latest_exports
from fundlens.runtime import cut_lineage
from fundlens.settings import CRITERIA, RANKING_LIMIT, SCREEN_BOUNDS
from fundlens.sources.tables import read_fund_snapshots

FUND = ("category", "symbol")
SETTING = ("run_date", "setting", "indicator")


def _scores(typed: DataFrame, bounds: Mapping, criteria: Mapping) -> DataFrame:
    """Every fund's score under every setting that lets it pass, and as shipped.

    A fund is kept with the one bound it fails, if any: it passes where that
    bound is dropped. Thus one aggregate per run date has the factors of all
    settings, and no setting screens the funds again.
    """
    terms = bound_terms(bounds)
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(term, F.lit(False)), F.lit(name)) for name, term in terms]))
    near = typed.withColumn("_failed", failed).where(F.size("_failed") <= 1).select(
        "run_date", *FUND, F.coalesce(F.get("_failed", F.lit(0)), F.lit("")).alias("_failed"),
        *[F.col(c).cast("double").alias(c) for c in criteria],
    )
    without = ["", *[name for name, _ in terms]]
    passes = {name: F.col("_failed").isin("", name) for name in without}
    factors = near.groupBy("run_date").agg(
        *[
            F.try_divide(F.stddev_samp(F.when(passes[name], F.col(c))), F.avg(F.when(passes[name], F.col(c)))).alias(f"{name}/{c}")
            for name in without
            for c in criteria
        ]
    )

    def score(bound: str, names: list[str]):
        total = F.lit(0.0)
        for name, weight in zip(names, weight_exprs(names, f"{bound}/")):
            total = total + F.coalesce(F.col(name) * weight, F.lit(0.0))
        return F.when(passes[bound], total)

    settings = [("shipped", "", score("", list(criteria)))]
    settings += [("bound", name, score(name, list(criteria))) for name, _ in terms]
    settings += [("criterion", name, score("", [c for c in criteria if c != name])) for name in criteria]
    rows = F.array(*[F.struct(F.lit(s).alias("setting"), F.lit(i).alias("indicator"), v.alias("score")) for s, i, v in settings])
    return near.join(factors, "run_date").select("run_date", *FUND, F.inline(rows)).where(F.col("score").isNotNull())


def screen_sensitivity(
    spark: SparkSession,
    tables_dir: str,
    bounds: Mapping = SCREEN_BOUNDS,
    criteria: Mapping = CRITERIA,
    limit: int = RANKING_LIMIT,
) -> DataFrame:
    """Redo every weekly ranking without each bound and each criterion, and compare.

    Per run date and dropped setting: the funds ``screened``, how many of the
    shipped top funds are ``kept`` in the new top, and ``winner_rank``, the place
    among all screened funds of the fund that the shipped settings rank first.
    """
    raw = read_fund_snapshots(spark, tables_dir)
    scores = cut_lineage(_scores(coerce_columns(latest_exports(raw)), bounds, criteria))
    top = ordinal_rank(scores, limit, SETTING).select(*SETTING, *FUND, "rank")
    # At most ``limit`` funds per run date.
    shipped = cut_lineage(top.where("setting = 'shipped'").select("run_date", *FUND, "rank"))
    kept = top.join(shipped.drop("rank"), ["run_date", *FUND]).groupBy(*SETTING).agg(F.count(F.lit(1)).alias("kept"))

    # The winner's place is the number of funds ahead of it, counted without a sort.
    winner = shipped.where("rank = 1").drop("rank")
    winner = scores.join(winner, ["run_date", *FUND]).select(
        *SETTING, F.struct((-F.col("score")).alias("score"), "symbol", "category").alias("_winner")
    )
    ahead = F.struct((-F.col("score")).alias("score"), "symbol", "category") <= F.col("_winner")
    places = scores.join(winner, list(SETTING), "left").groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("screened"), F.nullif(F.count_if(ahead), F.lit(0)).alias("winner_rank")
    )

    names = [("bound", name) for name, _ in bound_terms(bounds)] + [("criterion", name) for name in criteria]
    rows = F.array(*[F.struct(F.lit(s).alias("setting"), F.lit(i).alias("indicator")) for s, i in names])
    every = raw.select("run_date").distinct().select("run_date", F.inline(rows))
    return every.join(places, list(SETTING), "left").join(kept, list(SETTING), "left").select(
        *SETTING, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("screened", "kept")], "winner_rank"
    )
