"""Jobs over the crawl store (``fund_pages``) and the watchlists.

The daily flow finds each watched fund's latest usable page, parses only that
page, accepts funds whose eleven indicators are all present, saves the raw
snapshot and the rejects, and ranks the accepted funds exactly as the
fundamentals screen does.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import pages as P
from fundlens.operators import ranking
from fundlens.operators.cleaning import coerce_columns as type_columns
from fundlens.operators.screening import range_screen
from fundlens.operators.spells import value_spells
from fundlens.runtime import cut_lineage, new_work_dir
from fundlens.settings import CRAWL_RUN_DATE, CRITERIA, INDICATORS, PROFILES, RANKING_LIMIT, SCREEN_BOUNDS, Profile
from fundlens.sources import sinks
from fundlens.sources.tables import read_fund_pages, read_price_bars, read_watchlists

SHIPPED = PROFILES["shipped"]
RAW_COLUMNS = ("symbol", "category", *INDICATORS)
RANKED_COLUMNS = ("symbol", "category", *INDICATORS, "score", "rank")


def universe_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed symbol of every watchlist, repeats kept."""
    return P.universe_scan(read_watchlists(spark, tables_dir))


def universe_pages(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Each distinct watched fund with its latest usable stored page."""
    assets = P.universe_assets(read_watchlists(spark, tables_dir))
    return P.universe_pages(assets, read_fund_pages(spark, tables_dir), before)


def extract_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven indicator texts of every successfully fetched page."""
    return P.extract_indicators(read_fund_pages(spark, tables_dir))


def complete_records(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Watched funds split into accepted records and rejects with a reason."""
    located = universe_pages(spark, tables_dir, before)
    return P.complete_records(located, read_fund_pages(spark, tables_dir))


def raw_snapshot_sink(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Write the accepted raw records to the snapshot folder (replacing it) and read it back."""
    path = snapshot_dir or new_work_dir(spark, "raw_snapshot")
    accepted = complete_records(spark, tables_dir).where(F.col("status") == "accepted").select(*RAW_COLUMNS)
    sinks.write_snapshot(accepted, path)
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def fund_keys() -> dict:
    """(category, symbol) of a fund page address, NULL for any other address."""
    category, symbol = P.url_parts(F.col("url"))
    return {"category": category, "symbol": symbol}


def pages_to_raw_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Latest complete page per fund from the whole crawl store, written as the raw table."""
    latest = P.latest_complete_texts(read_fund_pages(spark, tables_dir), fund_keys())
    out = latest.select("symbol", "category", *INDICATORS, "fetched_at", "page_id")
    path = snapshot_dir or new_work_dir(spark, "raw_indicators")
    sinks.write_snapshot(out, path)
    return spark.read.parquet(path)


def rank_raw_records(raw: DataFrame, profile: Profile = SHIPPED) -> DataFrame:
    """Clean, type, screen and rank raw indicator records (statistics over this input)."""
    screened = range_screen(type_columns(raw.select(*RAW_COLUMNS)), profile.bounds)
    return ranking.gaussian_ahp_rank(screened, profile.criteria, profile.limit).select(*RANKED_COLUMNS)


def _day_end(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())


def daily_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date, root: str) -> DataFrame:
    """Save the raw texts of accepted funds and the rejects of a daily run under ``root``; read the texts back."""
    records = cut_lineage(complete_records(spark, tables_dir, before=_day_end(run_date)))
    accepted = records.where(F.col("status") == "accepted").select(*RAW_COLUMNS)
    rejected = records.where(F.col("status") == "rejected").select("category", "symbol", "page_id", "reason")
    sinks.write_snapshot(accepted, f"{root}/raw_snapshot")
    sinks.write_snapshot(rejected, f"{root}/rejects")
    return spark.read.parquet(f"{root}/raw_snapshot")


def _written(rows: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """``rows`` after they replaced the folder of their run date."""
    return rows.sparkSession.read.parquet(sinks.write_dated(rows, root, run_date)).select(*rows.columns)


def daily_fund_screen(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = CRAWL_RUN_DATE,
    out_root: str | None = None,
    profile: Profile = SHIPPED,
) -> DataFrame:
    """Daily run: watched funds' latest pages to a screened, ranked shortlist.

    Writes ``raw_snapshot`` (accepted texts, replaced), ``rejects`` (replaced)
    and ``results/run_date=<date>`` (that folder only) under ``out_root``. Every
    write replaces its target, so a rerun after a stop leaves the same folders.
    """
    root = out_root or new_work_dir(spark, "daily_fund_screen")
    snapshot = daily_snapshot(spark, tables_dir, run_date, root)
    return _written(rank_raw_records(snapshot, profile), f"{root}/results", run_date)


def crawl_screen_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The daily screen rerun for every fetch day of the store, one dated folder per day.

    For each day every watched fund uses its latest usable page fetched before
    the end of that day, exactly the page that day's run picks; the fund is
    accepted when that page has all eleven texts. Each chosen page is parsed
    once however many days use it, and all days are ranked in one job with
    statistics per day. Days whose screen keeps nobody get an empty folder;
    the list of such days is bounded by the number of fetch days.
    """
    from fundlens.plans.publish import read_results

    root = root or new_work_dir(spark, "crawl_screen_backfill")
    pages = read_fund_pages(spark, tables_dir)
    days = pages.select(F.to_date("fetched_at").alias("day")).where(F.col("day").isNotNull()).distinct()
    assets = P.universe_assets(read_watchlists(spark, tables_dir))
    located = cut_lineage(P.as_of_pages(assets, pages, days))
    texts = P.chosen_page_texts(located, pages).drop("url", "fetched_at")
    records = located.join(texts, "page_id").where(P.all_present())
    raw = records.select(*RAW_COLUMNS, F.col("day").alias("run_date"))
    # The statistics and the scores both read the screened rows; saved, the pages are parsed once.
    screened = cut_lineage(range_screen(type_columns(raw), SCREEN_BOUNDS))
    ranked = ranking.gaussian_ahp_rank(screened, CRITERIA, RANKING_LIMIT, group_by=("run_date",))
    sinks.replace_partitions(
        ranked.select("run_date", *RANKED_COLUMNS), root, "run_date", days.withColumnRenamed("day", "run_date")
    )
    return read_results(spark, root)


def _with_setups(ranked: DataFrame, tables_dir: str, run_date: dt.date, profile: Profile) -> DataFrame:
    """Ranked funds with their setup reports; funds that the feed never names have none."""
    from fundlens.plans.setups import setup_report, shortlist_report

    spark, averages = ranked.sparkSession, (run_date, profile.larry_williams, profile.crossover)
    if profile.limit is None:
        report = setup_report(spark, tables_dir, *averages)
    else:
        report = shortlist_report(spark, tables_dir, ranked, *averages)
    return ranked.join(report, "symbol", "left").select(*RANKED_COLUMNS, "larry_williams", "ma_crossover", "annual_volatility")


def daily_shortlist_signals(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = CRAWL_RUN_DATE,
    out_root: str | None = None,
    profile: Profile = SHIPPED,
) -> DataFrame:
    """The daily ranking with each fund's setup report, written to the run date's folder."""
    root = out_root or new_work_dir(spark, "daily_shortlist_signals")
    ranked = daily_fund_screen(spark, tables_dir, run_date, f"{root}/screen", profile)
    return _written(_with_setups(ranked, tables_dir, run_date, profile), f"{root}/shortlist", run_date)


def daily_shortlist_profiles(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = CRAWL_RUN_DATE,
    out_root: str | None = None,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """The daily flow under several settings; pages are read and parsed once for all.

    Each profile's rows replace the folder ``profile=<name>/run_date=<date>``.
    """
    root = out_root or new_work_dir(spark, "daily_shortlist_profiles")
    snapshot = daily_snapshot(spark, tables_dir, run_date, root)
    found = []
    for name, profile in profiles.items():
        # The ranked rows are joined and filter the bars, so they are computed once.
        ranked = cut_lineage(rank_raw_records(snapshot, profile))
        rows = _written(_with_setups(ranked, tables_dir, run_date, profile), f"{root}/profile={name}", run_date)
        found.append(rows.select(F.lit(name).alias("profile"), *rows.columns))
    return functools.reduce(DataFrame.unionByName, found)


# Crawl monitoring -------------------------------------------------------------------


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day and status: fetches, empty bodies, late arrivals, distinct urls."""
    pages = read_fund_pages(spark, tables_dir)
    late = F.col("stored_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    empty = F.col("html").isNull() | (F.length("html") == 0)
    return pages.groupBy(F.to_date("fetched_at").alias("fetch_day"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(empty).alias("empty_bodies"),
        F.count_if(late).alias("late"),
        F.countDistinct("url").alias("urls"),
    )


def crawl_distinct_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per fetch day: successful fetches and a HyperLogLog++ estimate of distinct urls."""
    pages = read_fund_pages(spark, tables_dir).where(F.col("http_status") == 200)
    return pages.groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.approx_count_distinct("url", rsd).alias("approx_urls"),
    )


def indicator_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day and indicator: pages, absent elements and placeholder texts."""
    texts = P.extract_indicators(read_fund_pages(spark, tables_dir))
    day = F.to_date("fetched_at").alias("fetch_day")
    aggs = [F.count(F.lit(1)).alias("pages")]
    for c in INDICATORS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"a_{c}"))
        aggs.append(F.count_if(F.trim(F.col(c)).isin("-", "")).alias(f"p_{c}"))
    per_day = texts.groupBy(day).agg(*aggs)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(f"a_{c}").alias("absent"), F.col(f"p_{c}").alias("placeholder")) for c in INDICATORS])
    )
    return per_day.select("fetch_day", "pages", stacked).select("fetch_day", "indicator", "pages", "absent", "placeholder")


def page_indicator_history(
    spark: SparkSession, tables_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Typed indicators per fund and fetch day from the latest complete page of that day.

    Written partitioned by fetch_day; a rerun replaces the days of the crawl
    store, and a day that no longer has a complete page becomes empty.
    """
    keys = dict(fund_keys(), fetch_day=F.to_date("fetched_at"))
    pages = read_fund_pages(spark, tables_dir)
    latest = P.latest_complete_texts(pages, keys)
    typed = type_columns(latest).select("category", "symbol", "fetch_day", "page_id", *INDICATORS)
    path = history_dir or new_work_dir(spark, "page_indicator_history")
    days = pages.select(F.to_date("fetched_at").alias("fetch_day")).where("fetch_day is not null")
    sinks.replace_partitions(typed, path, "fetch_day", days)
    return sinks.read_partitioned(spark, path, typed.schema).select(*typed.columns)


def indicator_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each fund's page showed for each indicator, and from when until when.

    The order is that of the fetches, however late a page was stored. Addresses
    that aren't fund pages are dropped before anything is parsed.
    """
    keys = fund_keys()
    texts = P.extract_indicators(read_fund_pages(spark, tables_dir).where(keys["symbol"].isNotNull()))
    values = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value")) for c in INDICATORS])
    seen = texts.select(*[c.alias(n) for n, c in keys.items()], "fetched_at", "page_id", F.inline(values))
    return value_spells(seen, ("category", "symbol", "indicator"))


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched fund: latest usable page, completeness and price-history span."""
    records = complete_records(spark, tables_dir).select(
        "category", "symbol", (F.col("status") == "accepted").alias("complete")
    )
    located = universe_pages(spark, tables_dir).select("category", "symbol", "page_id", "fetched_at")
    bars = read_price_bars(spark, tables_dir)
    span = bars.groupBy("symbol").agg(
        F.countDistinct("trade_date").alias("bar_days"),
        F.min("trade_date").alias("first_bar"),
        F.max("trade_date").alias("last_bar"),
    ).withColumnRenamed("symbol", "_feed")
    out = located.join(records, ["category", "symbol"]).join(
        span, F.concat(F.col("symbol"), F.lit(".SA")) == F.col("_feed"), "left"
    )
    return out.select(
        "category", "symbol", "page_id", "fetched_at", "complete",
        F.coalesce(F.col("bar_days"), F.lit(0)).cast("bigint").alias("bar_days"), "first_bar", "last_bar",
    )
