"""Map a file's header names to the standard fields.

The header is an array column, so each file's mapping is resolved where the file is read. Positions
are 1-based; 0 means the field is missing from the file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    concat,
    contains,
    exists,
    get,
    lit,
    lower,
    nullifzero,
    struct,
    transform,
)

from shelfledger.functions import typed_literal
from shelfledger.functions.text import trim_whitespace

# Standard fields in resolution order, each mapped to the substrings that identify it in a
# lowercase header name.
HEADER_HINTS = {
    "name": ("naziv",),
    "brand": ("marka", "brand"),
    "quantity": ("neto", "koli", "grama"),
    "unit": ("jedinica",),
    "regular_price": ("maloprod", "mpc"),
    "sale_price": ("posebn", "poseb.oblik", "mpc poseb", "akc", "sale"),
    "lowest_30d_price": ("30 dan", "30dana", "najni"),
    "anchor_price": ("sidrena", "anchor"),
    "barcode": ("barkod", "barcode", "ean"),
    "category": ("kategorij", "category", "grupe", "robna"),
}
STANDARD_FIELDS = tuple(HEADER_HINTS)


def _first_match_position(matches: Column) -> Column:
    return array_position(matches, True).cast("int")


def trimmed_header(header: Column | str) -> Column:
    """Trim whitespace from each header name."""
    return transform(header, lambda name: trim_whitespace(name))


def places_by_hints(header: Column | str) -> Column:
    """Return each standard field's position: the first unassigned header containing a hint."""

    def build_state(names: Column, positions: Column) -> Column:
        return struct(names.alias("names"), positions.alias("places"))

    def resolve_next_field(acc: Column, hints: Column) -> Column:
        names, assigned = acc["names"], acc["places"]

        def is_match(name: Column, index: Column) -> Column:
            is_unassigned = ~array_contains(assigned, index + 1)
            return is_unassigned & exists(hints, lambda hint: contains(name, hint))

        return build_state(
            names,
            concat(assigned, array(_first_match_position(transform(names, is_match)))),
        )

    all_hints = typed_literal(list(HEADER_HINTS.values()), "array<array<string>>")
    initial_state = build_state(
        transform(header, lambda name: lower(name)), typed_literal([], "array<int>")
    )
    return aggregate(all_hints, initial_state, resolve_next_field)["places"]


def find_position_by_name(header: Column | str, *aliases: str) -> Column:
    """Return the position of the first alias that appears in the header, or 0 if none does."""
    positions = [nullifzero(array_position(header, alias)) for alias in aliases]
    return coalesce(*positions, lit(0)).cast("int")


def find_position_by_pattern(header: Column | str, pattern: str) -> Column:
    """Return the position of the first header name matching the regex, or 0 if none does."""
    return _first_match_position(transform(header, lambda name: name.rlike(pattern)))


def find_missing_fields(positions: Column | str) -> Column:
    """Return the names of the standard fields missing from the file."""
    fields = typed_literal(list(STANDARD_FIELDS), "array<string>")
    return F.filter(fields, lambda _, index: get(positions, index) == 0)
