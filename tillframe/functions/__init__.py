"""Column expressions.  Each returns a Spark ``Column`` and stays inside the JVM."""

from tillframe.functions.cleaning import (
    clean_price, parse_dirty_date, split_full_name, strict_bigint,
)
from tillframe.functions.dates import (
    age_years, month_label, utc_date, utc_timestamp,
)
from tillframe.functions.text import capitalize, search_terms

__all__ = [
    "age_years", "capitalize", "clean_price", "month_label", "parse_dirty_date",
    "search_terms", "split_full_name", "strict_bigint", "utc_date", "utc_timestamp",
]
