"""Parse the abbreviated, localized engagement counts that X displays under a post."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import WHITESPACE_CLASS, strip

# Multipliers for Portuguese and English count suffixes.
SUFFIX_MULTIPLIERS = {"mil": 1_000, "k": 1_000, "mi": 1_000_000, "m": 1_000_000, "": 1}

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
_ABBREVIATED_COUNT_PATTERN = (
    rf"\A({_DECIMAL_PATTERN}){WHITESPACE_CLASS}*({'|'.join(SUFFIX_MULTIPLIERS)})\z"
)
_LONG_MAX = 2**63 - 1


def engagement_count(label: Column | str) -> Column:
    """Parse a label such as ``1,2 mil`` or ``3.4K``. Returns 0 for null input and null on 64-bit overflow.

    Two quirks are preserved for consistency with posts already stored. A comma or dot is always a
    decimal point and the product is a truncated double, so ``1.234`` is 1 and ``4,1 mi`` is 4099999.
    An unparseable label falls back to its digits, so ``1.234,5 mil`` is 12345.
    """
    normalized = F.translate(F.lower(strip(label)), ", ", ".")
    factors = F.str_to_map(
        F.lit(
            ",".join(
                f"{suffix}:{factor}" for suffix, factor in SUFFIX_MULTIPLIERS.items()
            )
        )
    )
    factor = F.try_element_at(
        factors.cast("map<string,double>"),
        F.regexp_extract(normalized, _ABBREVIATED_COUNT_PATTERN, 2),
    )
    product = (
        F.regexp_extract(normalized, _ABBREVIATED_COUNT_PATTERN, 1).cast("double")
        * factor
    )
    # The cast clamps 2**63 to the maximum long. No double equals that value, so it indicates overflow.
    scaled = F.nullif(product.try_cast("bigint"), F.lit(_LONG_MAX))
    digits = F.concat_ws("", F.lit("0"), F.regexp_replace(normalized, "[^0-9]+", ""))
    return F.when(
        F.regexp_like(normalized, F.lit(_ABBREVIATED_COUNT_PATTERN)), scaled
    ).otherwise(digits.try_cast("bigint"))
