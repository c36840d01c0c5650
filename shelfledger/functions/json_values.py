"""Parse semi-structured JSON with Spark's variant type."""

import json
import uuid
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    get,
    isnull,
    lit,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfledger.functions import prevent_inlining
from shelfledger.functions.text import null_if_empty

# JSON literals treated as empty: null, the empty string and zero.
_EMPTY_VALUE_PATTERN = r'\A(?:null|""|-?0(?:\.0*)?)\z'


def _try_parse_variant(body: Column) -> Column:
    """Parse the body as a variant; return null unless the entire body is a single JSON value."""
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # body in an array and check that the second element is a random sentinel.
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), body, lit(f',"{sentinel}"]')))
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == sentinel,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def _serialize_json(value: object) -> str:
    """Serialize a value to JSON without losing numeric precision."""
    if isinstance(value, dict):
        members = (
            f"{json.dumps(key)}:{_serialize_json(item)}" for key, item in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_json_elements(
    body: str | None, key: str | None, is_array_wanted: bool
) -> list[str] | None:
    try:
        page = json.loads(
            body or "", parse_float=Decimal, parse_constant=_reject_constant
        )
        elements = (
            page.get(key)
            if isinstance(page, dict)
            else page if is_array_wanted else None
        )
        return (
            list(map(_serialize_json, elements)) if isinstance(elements, list) else None
        )
    except (ValueError, ArithmeticError, RecursionError):
        return None


def with_array_elements(
    pages: DataFrame,
    body: Column,
    key: Column | None = None,
    allow_root_array: Column | None = None,
) -> DataFrame:
    """Add an `elements` column with the body's JSON array, or null if there is no valid array.

    The array is read from the object member `key`, or from the root if `allow_root_array` is true
    (the default). Spark cannot parse pages that exceed the variant size limit or, unless the
    session allows it, contain duplicate keys. Only those pages fall back to a Python UDF, which
    splits them into elements and keeps the last value of a duplicate key.
    """
    key = lit(None).cast("string") if key is None else key
    allow_root_array = lit(True) if allow_root_array is None else allow_root_array

    def extract_array(page: Column) -> Column:
        path = concat(lit('$["'), key, lit('"]'))
        nested_array = try_variant_get(page, path, "array<variant>")
        return coalesce(
            when(allow_root_array, try_cast_variant(page, "array<variant>")),
            nested_array,
        )

    def extract_elements_batch(
        bodies: pa.Array, keys: pa.Array, allow_root_flags: pa.Array
    ) -> pa.Array:
        elements = map(
            _extract_json_elements,
            bodies.to_pylist(),
            keys.to_pylist(),
            allow_root_flags.to_pylist(),
        )
        return pa.array(list(elements), pa.list_(pa.string()))

    native_elements = get(transform(array(_try_parse_variant(body)), extract_array), 0)
    json_strings = arrow_udf(extract_elements_batch, "array<string>")(
        when(isnull("elements"), body), key, allow_root_array
    )
    fallback_elements = transform(json_strings, lambda text: try_parse_json(text))
    parsed_pages = pages.withColumn("elements", prevent_inlining(native_elements))
    return parsed_pages.withColumn(
        "elements", prevent_inlining(coalesce("elements", fallback_elements))
    )


def member(value: Column | str, key: str, data_type: str = "variant") -> Column:
    """Return an object member, or null if the key is missing or the value is not an object."""
    return try_variant_get(value, f'$["{key}"]', data_type)


def try_cast_variant(value: Column | str, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def first_non_empty_string(value: Column | str, keys: tuple[str, ...]) -> Column:
    """Look up `keys` in order and return the first non-empty string."""
    return coalesce(*(null_if_empty(member(value, key, "string")) for key in keys))


def first_non_empty_value(value: Column | str, keys: tuple[str, ...]) -> Column:
    """Return the first value among `keys` that is not missing, null, an empty string or zero."""
    members = [member(value, key) for key in keys]
    return coalesce(
        *(when(~to_json(item).rlike(_EMPTY_VALUE_PATTERN), item) for item in members)
    )
