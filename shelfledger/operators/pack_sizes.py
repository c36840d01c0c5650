"""Parse pack sizes and normalize them to kilograms, litres or pieces."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, regexp_extract, when

from shelfledger.functions.prices import (
    AMOUNT,
    AMOUNT_LIMIT,
    first_number,
    normalize_decimal_separator,
)
from shelfledger.functions.text import SPACE

# Units used in product names. SMALL_UNITS are one thousandth of their base unit.
UNITS = ("g", "l", "ml", "kg", "kom")
SMALL_UNITS = ("g", "ml")

_WORD_END = r"(?![\p{L}\p{N}_])"
_MEASURE_PATTERN = (
    rf"(?i)(?<![0-9])([0-9]+(?:[.,][0-9]+)?){SPACE}*({'|'.join(UNITS)}){_WORD_END}"
)
_MULTIPACK_PATTERN = rf"(?<![0-9])([0-9]+)/1{_WORD_END}"
_SMALL_UNIT_PATTERN = rf"(?i)[^a-z](?:{'|'.join(SMALL_UNITS)})\z"


def with_pack_size(df: DataFrame) -> DataFrame:
    """Add `pack_size`, parsed from `name` or `quantity`, and record its source in `taken_from`.

    In order of precedence: the first measure in the name ('500g' is 0.5) unless it is zero, then a
    multipack count ('6/1' is 6), then the first number in the quantity text.
    """
    with_measure = df.withColumn("measure", regexp_extract("name", _MEASURE_PATTERN, 0))
    multipack = regexp_extract("name", _MULTIPACK_PATTERN, 1)
    from_quantity = first_number("quantity")
    with_source = with_measure.withColumn(
        "taken_from",
        when(col("measure").rlike("[1-9]"), "unit")
        .when(multipack != "", "multipack")
        .when(from_quantity.isNotNull(), "quantity")
        .otherwise("none"),
    )
    # Scale with an exponent suffix before the cast, so the size is rounded only once.
    exponent = when(col("measure").rlike(_SMALL_UNIT_PATTERN), "E-3").otherwise("")
    from_measure = concat(
        normalize_decimal_separator(regexp_extract("measure", _MEASURE_PATTERN, 1)),
        exponent,
    )
    size = (
        when(col("taken_from") == "unit", from_measure.try_cast(AMOUNT))
        .when(col("taken_from") == "multipack", multipack.try_cast(AMOUNT))
        .otherwise(from_quantity)
    )
    return (
        with_source.withColumn("pack_size", size)
        .withColumn(
            "pack_size", expr(f"if(pack_size < {AMOUNT_LIMIT}, pack_size, NULL)")
        )
        .drop("measure")
    )
