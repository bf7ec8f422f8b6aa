"""Jobs over the weekly raw indicator exports (``fund_snapshots``).

Each job takes a session and the folder that holds the tables, reads with a
declared schema and returns a DataFrame; nothing is collected. The flagship is
``screen_fundamentals``: clean and type the texts of one run, apply the range
screen, rank the survivors with Gaussian AHP and keep the top ten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import ranking
from fundlens.operators.cleaning import clean_locale_columns as clean_columns
from fundlens.operators.cleaning import coerce_columns as type_columns
from fundlens.operators.latest import global_row_number, latest_per_key
from fundlens.operators.screening import range_screen as apply_screen
from fundlens.operators.screening import screen_funnel_counts
from fundlens.settings import CRITERIA, INDICATORS, RANKING_LIMIT, SCREEN_BOUNDS, SNAPSHOT_RUN_DATE
from fundlens.sources.tables import read_fund_snapshots

KEYS = ("symbol", "category")
RANKED_COLUMNS = (*KEYS, *INDICATORS, "score", "rank")


def typed_snapshots(spark: SparkSession, tables_dir: str, fill: float | None = 0.0, scale_suffixes: bool = False) -> DataFrame:
    """All export rows, cleaned and typed (repeated rows kept)."""
    raw = read_fund_snapshots(spark, tables_dir)
    return type_columns(raw, fill=fill, scale_suffixes=scale_suffixes)


def latest_exports(raw: DataFrame, by_run_date: bool = True) -> DataFrame:
    """One export row per (run_date, category, symbol): the largest snapshot_id."""
    keys = ["run_date", "category", "symbol"] if by_run_date else ["category", "symbol"]
    rest = [c for c in raw.columns if c not in keys]
    return latest_per_key(raw, keys, ["snapshot_id"], rest).select(*raw.columns)


def typed_run(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Typed fundamentals of one run: one row per fund, the latest export of that date."""
    raw = read_fund_snapshots(spark, tables_dir).where(F.col("run_date") == F.lit(run_date))
    return type_columns(latest_exports(raw))


def screened_run(
    spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE, bounds: dict = SCREEN_BOUNDS
) -> DataFrame:
    return apply_screen(typed_run(spark, tables_dir, run_date), bounds)


# Scan, clean and type -------------------------------------------------------


def clean_locale_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its eleven texts rewritten to plain decimal text."""
    return clean_columns(read_fund_snapshots(spark, tables_dir))


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row typed: unparseable or missing values become 0."""
    return typed_snapshots(spark, tables_dir)


def coerce_columns_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row typed, keeping missing and unparseable values as NULL."""
    return typed_snapshots(spark, tables_dir, fill=None)


def clean_locale_columns_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row typed, with K and M suffixes scaling by 10^3 and 10^6."""
    return typed_snapshots(spark, tables_dir, scale_suffixes=True)


def range_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows of every run that pass the shipped screen."""
    return apply_screen(typed_snapshots(spark, tables_dir), SCREEN_BOUNDS)


def decision_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened rows projected onto the eight criteria in configured order."""
    return ranking.decision_matrix(
        range_screen(spark, tables_dir), CRITERIA, keys=("snapshot_id", "run_date", "symbol", "category")
    )


# Ranking steps over one run ---------------------------------------------------


def _run_matrix(spark: SparkSession, tables_dir: str, run_date: dt.date) -> DataFrame:
    return ranking.decision_matrix(
        screened_run(spark, tables_dir, run_date), CRITERIA, keys=("snapshot_id", "symbol", "category")
    )


def normalize_criteria(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Criteria of the screened run scaled to their best value by direction."""
    return ranking.normalize_criteria(_run_matrix(spark, tables_dir, run_date), CRITERIA)


def gaussian_factors(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Coefficient of variation of each criterion over the screened run (one row)."""
    return ranking.gaussian_factors(_run_matrix(spark, tables_dir, run_date), tuple(CRITERIA))


def criterion_weights(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Gaussian factors normalised to weights that sum to one (one row)."""
    return ranking.criterion_weights(gaussian_factors(spark, tables_dir, run_date), tuple(CRITERIA))


def weighted_score(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Score of each screened fund: weighted sum of its raw criterion values."""
    matrix = _run_matrix(spark, tables_dir, run_date)
    weights = ranking.criterion_weights(ranking.gaussian_factors(matrix, tuple(CRITERIA)), tuple(CRITERIA))
    return ranking.weighted_score(matrix, weights, tuple(CRITERIA)).select("snapshot_id", "symbol", "category", "score")


def attach_scores(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Each screened fund's full typed record with its score."""
    screened = screened_run(spark, tables_dir, run_date)
    scores = weighted_score(spark, tables_dir, run_date).select("snapshot_id", "score")
    return screened.join(scores, "snapshot_id", "inner").select("snapshot_id", *KEYS, *INDICATORS, "score")


def _scored_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date,
    normalize: bool = False,
    bounds: dict = SCREEN_BOUNDS,
    criteria: dict = CRITERIA,
) -> DataFrame:
    screened = screened_run(spark, tables_dir, run_date, bounds).select("snapshot_id", *KEYS, *INDICATORS)
    return ranking.gaussian_ahp_scores(screened, criteria, normalize=normalize)


def top_k(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """The ten highest-scoring screened funds of the run."""
    scored = _scored_run(spark, tables_dir, run_date)
    return ranking.top_k(scored, RANKING_LIMIT).select(*KEYS, *INDICATORS, "score")


def ordinal_rank(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Every screened fund numbered 1..n by score, no limit and no shared ranks."""
    scored = _scored_run(spark, tables_dir, run_date)
    return ranking.ordinal_rank(scored, limit=None).select(*KEYS, "score", "rank")


# End-to-end rankings ---------------------------------------------------------


def screen_fundamentals(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = SNAPSHOT_RUN_DATE,
    bounds: dict = SCREEN_BOUNDS,
    criteria: dict = CRITERIA,
    limit: int | None = RANKING_LIMIT,
) -> DataFrame:
    """Clean, type, screen and rank one run; the best ``limit`` funds with score and rank."""
    scored = _scored_run(spark, tables_dir, run_date, bounds=bounds, criteria=criteria)
    return ranking.ordinal_rank(scored, limit).select(*RANKED_COLUMNS)


def gaussian_ahp_rank(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Gaussian AHP top ten over all typed funds of the run, without the screen."""
    return ranking.gaussian_ahp_rank(typed_run(spark, tables_dir, run_date), CRITERIA, RANKING_LIMIT).select(
        *RANKED_COLUMNS
    )


def gaussian_ahp_rank_normalized(
    spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE
) -> DataFrame:
    """The flagship screen ranked on direction-normalised criteria."""
    scored = _scored_run(spark, tables_dir, run_date, normalize=True)
    return ranking.ordinal_rank(scored, RANKING_LIMIT).select(*RANKED_COLUMNS)


def category_ranking(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """The flagship screen ranked separately inside each fund category."""
    screened = screened_run(spark, tables_dir, run_date).select(*KEYS, *INDICATORS)
    ranked = ranking.gaussian_ahp_rank(
        screened, CRITERIA, RANKING_LIMIT, group_by=("category",), tiebreak=("symbol",)
    )
    return ranked.select(*RANKED_COLUMNS)


def screened_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds that pass the screen on each run date, from the latest export of that date."""
    typed = type_columns(latest_exports(read_fund_snapshots(spark, tables_dir)))
    return apply_screen(typed, SCREEN_BOUNDS).select("run_date", *KEYS, *INDICATORS)


def backfill_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten ranking of every run date, statistics computed per date."""
    screened = screened_history(spark, tables_dir)
    ranked = ranking.gaussian_ahp_rank(screened, CRITERIA, RANKING_LIMIT, group_by=("run_date",))
    return ranked.select("run_date", *RANKED_COLUMNS)


def ranking_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each criterion adds to the score of each fund in the weekly top tens.

    One row per ranked fund and criterion. Weights come from all screened funds
    of the run date. Where they are undefined they are NULL and add 0. The
    contributions of a fund sum to its score.
    """
    by_date, names = ("run_date",), tuple(CRITERIA)
    matrix = ranking.decision_matrix(screened_history(spark, tables_dir), CRITERIA, keys=by_date)
    weights = ranking.criterion_weights(ranking.gaussian_factors(matrix, names, by_date), names, by_date)
    parts = F.array(
        *[
            F.struct(
                F.lit(c).alias("criterion"),
                F.col(f"ranked.{c}").cast("double").alias("value"),
                F.col(f"weights.{c}").alias("weight"),
            )
            for c in names
        ]
    )
    ranked = backfill_rankings(spark, tables_dir).alias("ranked")
    return ranked.join(weights.alias("weights"), "run_date").select(
        "run_date", "rank", "category", "symbol", F.inline(parts)
    ).withColumn("contribution", F.coalesce(F.col("value") * F.col("weight"), F.lit(0.0)))


# Run-over-run analytics --------------------------------------------------------


def screen_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, how many funds survive each bound of the screen in turn."""
    typed = type_columns(latest_exports(read_fund_snapshots(spark, tables_dir)))
    counts = screen_funnel_counts(typed, SCREEN_BOUNDS, ["run_date"])
    return counts.select(
        "run_date",
        "funds",
        F.col("after_dividend_yield"),
        F.col("after_avg_daily_liquidity").alias("after_liquidity"),
        F.col("after_price_to_book"),
        F.col("after_holders"),
    )


def top10_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fund ever ranked: weeks in the top ten, best rank, first and last date, mean score."""
    ranked = backfill_rankings(spark, tables_dir)
    return ranked.groupBy("category", "symbol").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("rank").alias("best_rank"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.avg("score").alias("avg_score"),
    )


def run_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_date, prev_date) for every run date that has an earlier one.

    The window sees the distinct run dates only, one row per weekly run.
    """
    dates = read_fund_snapshots(spark, tables_dir).select("run_date").distinct()
    return dates.select(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("prev_date")
    ).where(F.col("prev_date").isNotNull())


def rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds entering, leaving or staying in the top ten from one run to the next."""
    ranked = backfill_rankings(spark, tables_dir).select("run_date", "category", "symbol", "rank")
    steps = run_steps(spark, tables_dir)
    now = ranked.join(steps, "run_date").select(
        "run_date", "prev_date", "category", "symbol", F.col("rank").alias("rank_now")
    )
    next_steps = steps.select(F.col("run_date").alias("next_date"), F.col("prev_date").alias("run_date"))
    before = ranked.join(next_steps, "run_date").select(
        F.col("next_date").alias("run_date"),
        F.col("run_date").alias("prev_date"),
        "category",
        "symbol",
        F.col("rank").alias("rank_before"),
    )
    both = now.join(before, ["run_date", "prev_date", "category", "symbol"], "full_outer")
    change = (
        F.when(F.col("rank_before").isNull(), F.lit("entered"))
        .when(F.col("rank_now").isNull(), F.lit("left"))
        .otherwise(F.lit("stayed"))
    )
    return both.select("run_date", "category", "symbol", "rank_now", "rank_before", change.alias("change"))


def shortlist_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, how much of the top ten is new against the run before.

    ``ranked`` is the size of the current top ten; ``turnover`` is the share of
    it that entered (NULL when nothing is ranked); ``mean_rank_move`` is the
    mean absolute rank change of the funds that stayed (NULL when none did).
    Every run date after the first has a row, with zero counts if both lists
    are empty.
    """
    changes = rank_changes(spark, tables_dir)
    kind = F.col("change")
    counts = changes.groupBy("run_date").agg(
        F.count("rank_now").alias("ranked"),
        F.count_if(kind == "entered").alias("entered"),
        F.count_if(kind == "left").alias("left"),
        F.count_if(kind == "stayed").alias("stayed"),
        F.avg(F.when(kind == "stayed", F.abs(F.col("rank_now") - F.col("rank_before")))).alias("mean_rank_move"),
    )
    joined = run_steps(spark, tables_dir).join(counts, "run_date", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("ranked", "entered", "left", "stayed")}
    return joined.select(
        "run_date", "prev_date",
        *[v.alias(c) for c, v in filled.items()],
        F.try_divide(filled["entered"].cast("double"), filled["ranked"]).alias("turnover"),
        "mean_rank_move",
    )


def ranking_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken stay of a fund in the weekly top ten.

    A spell is a maximal run of consecutive run dates (consecutive among all
    run dates, whatever their spacing) on which the fund is ranked: its first
    and last date, the number of runs, the days it spans, and its best and mean
    rank. Run dates are numbered without gathering them into one task; per-fund
    windows hold at most one row per run date.
    """
    ranked = backfill_rankings(spark, tables_dir).select("run_date", *KEYS, "rank")
    dates = read_fund_snapshots(spark, tables_dir).select("run_date").distinct()
    numbered = global_row_number(dates, [F.col("run_date")], "_run_no")
    # One row per run date, so the numbering is broadcast.
    rows = ranked.join(F.broadcast(numbered), "run_date")
    per_fund = Window.partitionBy(*KEYS).orderBy("_run_no")
    islands = rows.withColumn("_spell", F.col("_run_no") - F.row_number().over(per_fund))
    spells = islands.groupBy(*KEYS, "_spell").agg(
        F.min("run_date").alias("spell_start"),
        F.max("run_date").alias("spell_end"),
        F.count(F.lit(1)).alias("runs"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("mean_rank"),
    )
    return spells.select(
        "category", "symbol", "spell_start", "spell_end", "runs",
        F.datediff("spell_end", "spell_start").cast("bigint").alias("span_days"),
        "best_rank", "mean_rank",
    )


def indicator_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5 and 0.9 quantiles of yield and price-to-book per run and category."""
    typed = type_columns(latest_exports(read_fund_snapshots(spark, tables_dir)))
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = typed.groupBy("run_date", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dividend_yield", qs, accuracy).alias("_dy"),
        F.percentile_approx("price_to_book", qs, accuracy).alias("_pb"),
    )
    return agg.select(
        "run_date",
        "category",
        "n",
        F.col("_dy")[0].alias("dividend_yield_p50"),
        F.col("_dy")[1].alias("dividend_yield_p90"),
        F.col("_pb")[0].alias("price_to_book_p50"),
        F.col("_pb")[1].alias("price_to_book_p90"),
    )
