"""Shipped configuration of the screening and setup jobs.

These are the parameters a run uses unless the caller passes others: the
eleven indicators collected per fund, the range screen, the ranking criteria
with their directions, and the moving-average setups. Dates are the defaults
for the stored data set; schedulers pass their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

# The eleven indicators scraped per fund, in page order.
INDICATORS = (
    "price",
    "dividend_yield",
    "return_12m",
    "book_value_per_share",
    "price_to_book",
    "cash",
    "dy_cagr",
    "value_cagr",
    "holders",
    "avg_income_24m",
    "avg_daily_liquidity",
)
INTEGER_INDICATORS = ("holders", "avg_daily_liquidity")

# Range screen: column -> (inclusive minimum, inclusive maximum); None is open.
SCREEN_BOUNDS = {
    "dividend_yield": (12, 20),
    "avg_daily_liquidity": (200000, None),
    "price_to_book": (0, 0.85),
    "holders": (10000, None),
}

# Ranking criteria in configured order: name -> direction (+1 benefit, -1 cost).
CRITERIA = {
    "price": -1,
    "dividend_yield": 1,
    "avg_daily_liquidity": 1,
    "price_to_book": -1,
    "holders": 1,
    "cash": 1,
    "dy_cagr": 1,
    "value_cagr": 1,
}
RANKING_LIMIT = 10

# Moving-average setups.
CROSSOVER = {"exponential": True, "short_period": 9, "long_period": 21}
LARRY_WILLIAMS = {"exponential": True, "short_period": 9, "filter_ma": 50}
VOLATILITY_PERIOD = 21
TRADING_DAYS_PER_YEAR = 252
HISTORY_MONTHS = 12



@dataclass(frozen=True)
class Profile:
    """Settings of a daily run: screen, criteria, size of the shortlist (None: everyone), averages."""

    bounds: Mapping[str, tuple[float | None, float | None]] = field(default_factory=lambda: SCREEN_BOUNDS)
    criteria: Mapping[str, int] = field(default_factory=lambda: CRITERIA)
    limit: int | None = RANKING_LIMIT
    larry_williams: Mapping[str, int | bool] = field(default_factory=lambda: LARRY_WILLIAMS)
    crossover: Mapping[str, int | bool] = field(default_factory=lambda: CROSSOVER)

    def __post_init__(self) -> None:
        """Refuse unknown indicators; a screen entry without bounds may name anything."""
        bounded = {name for name, bounds in self.bounds.items() if tuple(bounds) != (None, None)}
        unknown = sorted((bounded | set(self.criteria)) - set(INDICATORS))
        if unknown:
            raise ValueError(f"unknown indicators: {', '.join(unknown)}")


# Ways to run the daily flow side by side: as shipped, for income, and without any screen.
PROFILES = {
    "shipped": Profile(),
    "income": Profile(
        bounds={"dividend_yield": (8, None), "avg_daily_liquidity": (50000, None)},
        criteria={"dividend_yield": 1, "dy_cagr": 1, "avg_income_24m": 1},
        limit=20,
        larry_williams=dict(LARRY_WILLIAMS, exponential=False),
        crossover=dict(CROSSOVER, exponential=False),
    ),
    "open": Profile(
        bounds={},
        limit=None,
        larry_williams={"exponential": True, "short_period": 5, "filter_ma": 30},
        crossover={"exponential": True, "short_period": 5, "long_period": 13},
    ),
}

# Where each indicator sits on a fund page: element paths below the second div
# child of the element with id "main-2"; the text is that of the first
# descendant whose class list holds "value".
PAGE_ANCHOR_ID = "main-2"
PAGE_CONTAINER = "div[2]"
VALUE_CLASS = "value"
LOCATORS = {
    "price": "div[1]/div[1]/div/div[1]",
    "dividend_yield": "div[1]/div[4]/div/div[1]",
    "return_12m": "div[1]/div[5]/div/div[1]",
    "book_value_per_share": "div[5]/div/div[1]",
    "price_to_book": "div[5]/div/div[2]",
    "cash": "div[5]/div/div[3]",
    "dy_cagr": "div[5]/div/div[4]",
    "value_cagr": "div[5]/div/div[5]",
    "holders": "div[5]/div/div[6]",
    "avg_income_24m": "div[6]/div/div/div[1]",
    "avg_daily_liquidity": "div[6]/div/div/div[3]",
}

# Page addresses are base/category/symbol.
PAGE_BASE_URL = "https://funds.example/"
EXCHANGE_SUFFIX = ".SA"

# Default run dates of the stored data set.
SNAPSHOT_RUN_DATE = dt.date(2024, 12, 27)
PRICE_AS_OF = dt.date(2024, 12, 31)
CRAWL_RUN_DATE = dt.date(2024, 12, 31)
