"""Table-level cleaning and typing of the raw indicator texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import numbers
from fundlens.functions.numbers import clean_locale_text
from fundlens.settings import INDICATORS, INTEGER_INDICATORS


def clean_locale_columns(
    df: DataFrame, columns: Sequence[str] = INDICATORS, placeholders_to_zero: bool = True
) -> DataFrame:
    """Rewrite the Brazilian-formatted text columns into plain decimal text.

    Only string columns present in ``df`` are touched; other columns pass through.
    """
    types = dict(df.dtypes)
    out = [
        clean_locale_text(F.col(c), placeholders_to_zero).alias(c)
        if c in columns and types[c] == "string"
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*out)


def coerce_columns(
    df: DataFrame,
    columns: Sequence[str] = INDICATORS,
    integer_columns: Sequence[str] = INTEGER_INDICATORS,
    fill: float | None = 0.0,
    scale_suffixes: bool = False,
) -> DataFrame:
    """Clean and type the indicator text columns.

    Doubles by default, ``integer_columns`` as bigint truncated toward zero.
    Unparseable and NULL values become ``fill`` (``None`` keeps them NULL, and
    then ``"-"`` and ``""`` stay unparseable too). ``scale_suffixes`` makes a
    trailing ``" K"`` or ``" M"`` multiply the value instead of appending
    zeros. Columns absent from ``df`` are skipped.

    The work is staged in projections (clean, parse, fill) so each regular
    expression is evaluated once per value.
    """
    targets = [c for c in df.columns if c in columns]
    passthrough = [F.col(c) for c in df.columns if c not in targets]
    keep_placeholders = fill is None

    stage = []
    for c in targets:
        if scale_suffixes:
            stage.append(numbers.separators_and_units(F.col(c)).alias(f"_u_{c}"))
        else:
            stage.append(
                numbers.clean_locale_text(F.col(c), not keep_placeholders).alias(f"_t_{c}")
            )
    cur = df.select(*passthrough, *stage)

    if scale_suffixes:
        cur = cur.select(
            *passthrough,
            *[numbers.suffix_power(F.col(f"_u_{c}")).alias(f"_m_{c}") for c in targets],
            *[F.col(f"_u_{c}") for c in targets],
        )
        cur = cur.select(
            *passthrough,
            *[F.col(f"_m_{c}") for c in targets],
            *[
                numbers.finish_cleaning(
                    numbers.drop_scale_suffix(F.col(f"_u_{c}"), F.col(f"_m_{c}")),
                    not keep_placeholders,
                ).alias(f"_t_{c}")
                for c in targets
            ],
        )

    def _parsed(c: str):
        return numbers.parse_number(F.col(f"_t_{c}"))

    if scale_suffixes:
        cur = cur.select(*passthrough, *[numbers.raised(F.col(f"_t_{c}"), F.col(f"_m_{c}")).alias(f"_t_{c}") for c in targets])
    cur = cur.select(*passthrough, *[_parsed(c).alias(f"_d_{c}") for c in targets])

    def _final(c: str):
        v = numbers.finite_or_null(F.col(f"_d_{c}"))
        # A number too large for a bigint is missing too, so it is typed first.
        v = v.try_cast("bigint") if c in integer_columns else v
        if fill is not None:
            v = F.coalesce(v, F.lit(fill).cast("bigint" if c in integer_columns else "double"))
        return v.alias(c)

    cur = cur.select(*passthrough, *[_final(c) for c in targets])
    return cur.select(*df.columns)
