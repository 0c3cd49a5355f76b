"""Column-wise table operators used by the cleaners.

Each takes a DataFrame and a per-column specification and returns a new
DataFrame with those columns replaced in place (column order kept).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyops.functions.features import month_label, quarter_label
from supplyops.functions.text import strip, strip_lower, strip_title, strip_upper

TEXT_RULES = {"strip": strip, "title": strip_title, "upper": strip_upper, "lower": strip_lower}


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def normalize_text(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Strip Unicode white space, then apply ``title``, ``upper``, ``lower`` or no casing (``strip``)."""
    return df.withColumns({c: TEXT_RULES[rule](c) for c, rule in rules.items()})


def parse_dates(df: DataFrame, cols: Sequence[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Text to date; NULL stays NULL and malformed text fails the job instead of becoming NULL."""
    def parse(c: str) -> Column:
        parsed = F.try_to_date(F.col(c), fmt)
        bad = F.col(c).isNotNull() & parsed.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"malformed date in {c}: "), F.col(c)))
                      .cast("date")).otherwise(parsed)
    return df.withColumns({c: parse(c) for c in cols})


def add_calendar(df: DataFrame, col: str, prefix: str, parts: Sequence[str] = ("month", "year", "quarter")) -> DataFrame:
    """Append ``<prefix>_month`` ('yyyy-MM'), ``<prefix>_year`` and ``<prefix>_quarter`` ('Q1'..'Q4')."""
    exprs = {"month": month_label(col), "year": F.year(col).cast("int"), "quarter": quarter_label(col)}
    return df.withColumns({f"{prefix}_{p}": exprs[p] for p in parts})
