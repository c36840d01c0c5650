"""Test column functions against pure Python references, using generated and handwritten input."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from shelfledger.functions import barcodes, file_names, prices, text
from shelfledger.functions.encodings import decoded, detect_encoding
from shelfledger.functions.headers import STANDARD_FIELDS, places_by_hints
from shelfledger.operators.cleaning import clean_standard_fields
from shelfledger.operators.pack_sizes import with_pack_size
from shelfledger.sources.delimited_files import with_records
from tests.brute_force import documents, values
from tests.comparing import collect_sorted_rows
from tests.tables import create_df, line

# Spark job overhead dominates the cost, so each example is a large batch of values.
hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def batches_of(element_strategy):
    return st.lists(element_strategy, min_size=150, max_size=200)


def text_batches_of(*fragments):
    return batches_of(
        st.lists(st.sampled_from(fragments), max_size=9).map(fragments[0][:0].join)
    )


def apply_column_function(spark, column_fn, inputs, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    "rule", ["digits_only", "keep_minus", "first_number", "plain_number"]
)
@hypothesis_settings
@given(cells=text_batches_of(*"0159.,-+ €e\n\xa0", "9999", "00005"))
def test_price_parsing_matches_reference(spark, rule, cells):
    assert apply_column_function(spark, getattr(prices, rule), cells) == list(
        map(getattr(values, rule), cells)
    )


@hypothesis_settings
@given(cells=text_batches_of(*"01 \t\n\xa0\u2003\u200b\x1fa", "nan", "n"))
def test_barcode_and_text_cleaning_strips_unicode_whitespace(spark, cells):
    assert apply_column_function(spark, barcodes.clean_barcode, cells) == list(
        map(values.barcode, cells)
    )
    assert apply_column_function(spark, text.clean_text, cells) == list(
        map(values.text, cells)
    )


@hypothesis_settings
@given(names=text_batches_of(*"015,. \xa0xgLč_", "/1", "ml", "KG", "kom", "9999999"))
def test_pack_size_parsing_matches_reference(spark, names):
    df = create_df(
        spark, "name string, quantity string", [(name, "2,5") for name in names]
    )
    sizes = [row.pack_size for row in with_pack_size(df).collect()]
    assert sizes == [values.pack_size(name, "2,5") for name in names]


@hypothesis_settings
@given(
    names=text_batches_of(
        *"-_./ ", "2026", "04", "31", "2026-04-01", "02.04.2026", "ĐAKOVO", "ab"
    )
)
def test_file_name_parsing_matches_reference(spark, names):
    assert apply_column_function(spark, file_names.file_date, names) == list(
        map(values.file_date, names)
    )
    assert apply_column_function(spark, file_names.file_location, names) == list(
        map(values.location, names)
    )


@hypothesis_settings
@given(
    contents=text_batches_of(
        *(b"a", b"\x00", b"\xc4\x8d", b"\xe8", b"\x81", b"\xd8", b"\xdc"),
        *(b"\xff\xfe", b"\xfe\xff", b"\xef\xbb\xbf"),
    )
)
def test_encoding_detection_and_decoding_match_reference(spark, contents):
    def detect_and_decode(content):
        return array(
            detect_encoding(content), decoded(content, detect_encoding(content))
        )

    actual = apply_column_function(spark, detect_and_decode, contents, "binary")
    assert list(map(tuple, actual)) == list(map(documents.decode, contents))


@hypothesis_settings
@given(texts=text_batches_of(*'a;,"\n\r ', '""', "\r\n", ';"'))
def test_record_splitting_matches_reference(spark, texts):
    df = create_df(
        spark, "text string, separator string", [(csv_text, ";") for csv_text in texts]
    )
    for csv_text, row in zip(texts, with_records(df).collect()):
        records = [row.header, *row.records] if row.header else []
        assert (records, row.unclosed) == documents.split(csv_text, ";")


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a;"\n' * 100_000
    csv_text = 'h\n"{}"'.format(field.replace('"', '""'))
    df = create_df(spark, "text string, separator string", [(csv_text, ";")])
    assert with_records(df).first().records == [[field]]


@hypothesis_settings
@given(
    headers=batches_of(
        st.lists(
            st.sampled_from(
                ["Naziv", "MPC", "MPC posebna", "EAN", "naziv grupe", "Akcija", ""]
            )
        )
    )
)
def test_header_hint_mapping_matches_reference(spark, headers):
    for header, positions in zip(
        headers, apply_column_function(spark, places_by_hints, headers, "array<string>")
    ):
        actual = {
            field: position - 1
            for field, position in zip(STANDARD_FIELDS, positions)
            if position
        }
        assert actual == documents.infer_column_mapping(header)


INVALID_HTML_ENTITY = "&#" + "9" * 5000


@pytest.mark.parametrize(("zero_sale_is_price", "paid"), [(True, 0), (False, 2)])
def test_zero_sale_price_never_sets_sale_flag(spark, zero_sale_is_price, paid):
    lines_df = create_df(spark, "price_rows", [line("1", "2", sale_price="0,00")])
    cleaned_df = clean_standard_fields(lines_df, zero_sale_is_price=zero_sale_is_price)
    assert collect_sorted_rows(cleaned_df, "current_price", "is_on_sale") == [
        (paid, False)
    ]
