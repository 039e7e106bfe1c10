"""Text rules on product descriptions: soft-drink keywords, brand and pack size.

All three are native Spark expressions (no Python per row), so they run
inside whole-stage code generation on the scan side of the product join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import col_of

# Substrings of an upper-cased description that mark a soft drink.
SOFT_DRINK_KEYWORDS = (
    "COLA", "SODA", "SOFT", "DRINK", "PEPSI", "COKE", "COCA", "SPRITE",
    "FANTA", "7UP", "DIET", "ROOT BEER", "GINGER ALE", "MOUNTAIN DEW", "DR PEPPER",
)

# Brands in match order: the first one contained in the description wins.
BRANDS = (
    "COCA", "COKE", "PEPSI", "SPRITE", "FANTA", "7UP", "MOUNTAIN DEW", "DR PEPPER",
    "A&W", "SCHWEPPES", "RC", "SIERRA MIST", "CRYSTAL PEPSI",
)

OTHER_BRAND = "OTHER"

# Pack-size patterns tried in order on "SIZE DESCRIP": ounces, litres, pack count.
PACK_PATTERNS = (
    (r"(\d+)\s*OZ", "OZ"),
    (r"(\d+)\s*L", "L"),
    (r"(\d+)\s*PK", "PK"),
)


def has_keyword(descrip: Column | str, keywords=SOFT_DRINK_KEYWORDS) -> Column:
    """True when the upper-cased text contains any keyword; null text gives False."""
    text = F.upper(col_of(descrip))
    hit = reduce(lambda a, b: a | b, [text.contains(k) for k in keywords])
    return F.coalesce(hit, F.lit(False))


def extract_brand(descrip: Column | str, brands=BRANDS, other: str = OTHER_BRAND) -> Column:
    """First brand of ``brands`` contained in the upper-cased text, else ``other``."""
    text = F.upper(F.coalesce(col_of(descrip), F.lit("")))
    expr = None
    for b in brands:
        expr = F.when(text.contains(b), F.lit(b)) if expr is None else expr.when(text.contains(b), F.lit(b))
    return expr.otherwise(F.lit(other))


def extract_pack(size: Column | str, descrip: Column | str) -> Column:
    """Pack size read from ``size + ' ' + descrip``: digits before OZ, else L, else PK."""
    text = F.upper(F.concat(F.coalesce(col_of(size), F.lit("")), F.lit(" "),
                            F.coalesce(col_of(descrip), F.lit(""))))
    result = F.lit(None).cast("string")
    for pattern, unit in reversed(PACK_PATTERNS):
        digits = F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
        result = F.when(digits.isNotNull(), F.concat(digits, F.lit(unit))).otherwise(result)
    return result
