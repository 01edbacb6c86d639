"""Tests for column expressions on synthetic edge cases, malformed text and generated values."""

import itertools
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from moodwire.arguments import parse_compact_date
from moodwire.functions import csv_text, numbers, objects, sentiment, text, times
from moodwire.functions.json_text import read_json
from tests.support import plain
from tests.support.compare import collect_rows
from tests.support.odd_rows import make_csv_document

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
edge_case_text = st.text(alphabet="a,;\"'\\\n\r \té🙂", max_size=8)
documents = st.lists(st.lists(edge_case_text, min_size=2, max_size=4), max_size=4)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, dtype=pa.string()):
        df = spark.createDataFrame(pa.table({"value": pa.array(values, dtype)}))
        return [row[0] for row in collect_rows(df.select(column_fn(col("value"))))]

    return evaluate


def parsed(document):
    return transform(csv_text.split_csv_records(document), csv_text.csv_fields)


def test_iso_timestamps_convert_to_utc_dates(apply):
    cases = {
        "2024-05-01T23:30:00Z": "2024/05/01",
        "2024-05-01T23:30:00-05:00": "2024/05/02",
        "2024-05-01T00:30:00.5+01:00": "2024/04/30",
        "2021-03-04 05:06:07": "2021/03/04",
        "1969-12-31T23:59:59.999999": "1969/12/31",
        "0001-01-01": "0001/01/01",
        "9999-12-31T23:59:59.999999Z": "9999/12/31",
    } | dict.fromkeys(
        ["2024/05/01", "2024", "2023-02-29", "2024-05-01T24:00:00", "now", "", None]
    )
    dates = apply(
        lambda c: times.format_date(times.utc_date(times.parse_iso_timestamp(c))),
        [*cases],
    )
    assert dates == [*cases.values()]


def test_timestamps_are_formatted_in_utc_during_dst_gap(apply):
    values = ["2024-03-10T02:30:00.9Z"]
    parse = times.parse_iso_timestamp
    assert apply(lambda c: times.format_iso_timestamp(parse(c)), values) == [
        "2024-03-10T02:30:00"
    ]
    assert apply(lambda c: times.format_timestamp(parse(c), "d.M. HH"), values) == [
        "10.3. 02"
    ]


def test_epoch_seconds_are_floored_and_range_checked(apply):
    values = [1.9, -0.5, 253402300800.0, -62135596801.0, float("nan"), None]
    expected = [
        datetime(1970, 1, 1, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        *[None] * 4,
    ]
    assert apply(times.epoch_to_timestamp, values, pa.float64()) == expected


def test_compact_dates_require_eight_digits_and_valid_date(apply):
    invalid = [
        "20230229",
        "202411",
        "20240101x",
        "20240101\n",
        "２０２４０１０１",
        "00000101",
        "",
    ]
    assert apply(times.parse_compact_date, ["20240229"]) == [date(2024, 2, 29)]
    assert apply(times.parse_compact_date, invalid) == [None] * len(invalid)
    for value in invalid:
        with pytest.raises(ValueError, match="yyyyMMdd"):
            parse_compact_date(value)


def test_numbers_are_parsed_strictly(apply):
    values = [
        "+7",
        "-9223372036854775808",
        "9223372036854775808",
        "7.0",
        " 7",
        "1d",
        "NaN",
        "1e2",
    ]
    assert apply(numbers.parse_integer, values) == [
        plain.integer(value) for value in values
    ]
    assert apply(numbers.parse_decimal, values) == [
        plain.decimal(value) for value in values
    ]


def test_decimals_are_formatted_without_scientific_notation(apply):
    cases = {
        1.0: "1.0",
        0.85: "0.85",
        1.25e-7: "0.000000125",
        1e7: "10000000.0",
        np.nan: None,
    }
    assert apply(numbers.decimal_text, [*cases], pa.float64()) == [*cases.values()]


def test_malformed_json_returns_null_instead_of_partial_result(apply):
    malformed = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "",
        None,
    ]
    results = apply(
        lambda c: read_json(c, "a string"), ['{"a": "x"}', '{"A": "x"}', *malformed]
    )
    assert results == [{"a": "x"}, {"a": None}, *[None] * len(malformed)]


def test_json_parsing_matches_json_module(apply):
    texts = [
        '{"a": "x"},"b":1',
        '{"a": "x"},1',
        '{"a": "x"}]',
        '{"a": "x"},0]',
        ' {"a": "x"}\n',
    ]
    texts += ['{"a": "x", "a": "y"}', '{"b": {"c": 1, "c": 2}, "a": "x"}']
    expected = [
        document and {"a": document["a"]} for document in map(plain.load_json, texts)
    ]
    assert apply(lambda c: read_json(c, "a string"), texts) == expected


def test_phrase_matching_is_literal_and_ignores_only_ascii_case(apply):
    values = ["A.B (c)", "axb (c)", "É", "é", None]
    matches = apply(lambda c: text.contains_any_phrase(c, ["a.b (C)", "é"]), values)
    assert matches == [True, False, False, True, None]


def test_object_uris_split_into_bucket_and_key_at_first_slash(apply):
    cases = {
        " s3://b/k/s3://x\n": ["b", "k/s3://x"],
        "b/k": ["b", "k"],
        "s3://b": ["b", None],
        "s3://b/": ["b", ""],
    }
    assert apply(lambda c: array(*objects.split_object_uri(c)), [*cases]) == [
        *cases.values()
    ]


@few_examples
@given(st.lists(st.text(alphabet='ab,"\n\r ', max_size=20), min_size=40, max_size=60))
def test_csv_parsing_matches_csv_module(apply, texts):
    expected = [
        [header, *rows] if header else [] for header, rows in map(plain.load_csv, texts)
    ]
    assert apply(parsed, texts) == expected


@few_examples
@given(st.lists(edge_case_text, min_size=40, max_size=60))
def test_csv_formatting_matches_csv_module(apply, values):
    lines = apply(lambda c: csv_text.format_csv_line(c, c), values)
    assert lines == [make_csv_document([value, value]) for value in values]


@few_examples
@given(st.lists(documents, min_size=10, max_size=20))
def test_swap_dialect_supports_custom_delimiter_and_quote(apply, csv_tables):
    def swap(column):
        return csv_text.swap_dialect(column, lit(";"), lit("'"))

    def parse_custom_dialect(document):
        return transform(parsed(swap(document)), lambda record: transform(record, swap))

    serialized = [
        make_csv_document(*rows, delimiter=";", quote="'") for rows in csv_tables
    ]
    assert apply(parse_custom_dialect, serialized) == csv_tables


def test_long_and_wide_records_do_not_cause_stack_overflow(apply):
    records = [['a"\n' * 200_000, "b"], ["c"] * 50_000]
    assert apply(parsed, [make_csv_document(*records)]) == [records]


def test_labels_match_numpy_across_probability_grid(apply):
    def compute_label(column):
        return sentiment.sentiment_label(**sentiment.collapse_probabilities(column))

    vectors = (
        np.array([v for v in itertools.product(range(17), repeat=5) if sum(v) == 16])
        / 16
    )
    label_indices = np.add.reduceat(vectors, [0, 2, 3], axis=1).argmax(axis=1)
    invalid = [None, [0.5, None, 0.0, 0.0, 0.5], [np.nan] * 5]
    labels = apply(compute_label, vectors.tolist() + invalid, pa.list_(pa.float64()))
    assert labels == [plain.LABELS[index] for index in label_indices] + [None] * 3


def test_softmax_is_shift_invariant(apply):
    shifted = [
        [shift + logit for logit in (0, 1, -2, 0.5, 3)] for shift in (0, 1000, -1000)
    ]
    for result in apply(sentiment.softmax, shifted, pa.list_(pa.float32())):
        assert result == pytest.approx(plain.softmax(shifted[0]), rel=1e-12)
