"""Test column functions against Python's built-in number, date, JSON and UUID handling."""

import json
import random
import re
import time
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import INF, NAN, assert_rows, values

from gridspark.functions import dates, json_text, numbers, paths, templates
from gridspark.functions.redaction import redact, redact_message


@pytest.fixture
def apply(spark):
    """Apply a column function to a list of values."""

    def run(func, inputs, dtype="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
        return values(df.select(func(F.col("value"))))

    return run


def test_parse_number_matches_python_float(apply):
    texts = [
        "1_000",
        " 5 ",
        "\t7.",
        ".5",
        "1e3",
        "1E-2",
        "+nan",
        "-Infinity",
        "INF",
        "1e999",
        "1_0.0_1e1_0",
    ]
    texts += [
        "",
        " ",
        ".",
        "12d",
        "1f",
        "0x10",
        "1,204.50",
        "1__0",
        "_1",
        "1_",
        "1 0",
        "e3",
        "--1",
        "1e",
    ]

    def parse_with_float(text):
        try:
            return (float(text),)
        except ValueError:
            return (None,)

    assert_rows(
        zip(apply(numbers.parse_number, texts)),
        map(parse_with_float, texts),
        ordered=True,
    )


def test_parse_integer_returns_null_for_overflow_or_invalid_text(apply):
    texts = [
        " +7 ",
        "-9223372036854775808",
        "9223372036854775808",
        "7.0",
        "\t7",
        "7\n",
        "",
    ]
    assert apply(numbers.parse_integer, texts) == [
        7,
        -(2**63),
        None,
        None,
        None,
        None,
        None,
    ]


def test_format_double_matches_python_formatting(spark):
    rng = random.Random(1)
    cases = [
        (value, 2)
        for value in (
            0.125,
            2.675,
            -0.0,
            -0.001,
            999.999,
            1e23,
            2.0**70,
            INF,
            -INF,
            NAN,
        )
    ]
    cases += [(1234567890123456.75, 2), (2.5, 0), (3.5, 0), (0.1, 15)]
    cases += [(float(f"5e-{places + 1}"), places) for places in range(16)]
    cases += [
        (0.1, 17),
        (1e40, 2),
        (0.0, 20),
        (5e-324, 330),
        (1 - 2**-53, 16),
        (2.0**63, 0),
    ]
    cases += [(odd / 2**18, 17) for odd in (1, 3, 5, 7)] + [(1.7976931348623157e308, 1)]
    cases += [
        (rng.random() * 10 ** rng.randrange(-30, 60), 16 + n % 40) for n in range(300)
    ]
    for _ in range(3000):
        places = rng.randrange(7)
        near_tie = (rng.randrange(10 ** rng.randrange(1, 13)) + 0.5) / 10**places
        cases += [
            (near_tie, places),
            (rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 30), places),
        ]
    df = spark.createDataFrame(cases, "value double, places int")
    formatted = values(
        df.select(
            numbers.format_double(F.col("value"), F.col("places"), thousands=True)
        )
    )
    assert formatted == [f"{value:,.{places}f}" for value, places in cases]


def test_format_double_preserves_all_digits_of_large_values(apply):
    formatted = apply(
        lambda value: numbers.format_double(value, 1), [-1.25e300, None], "double"
    )
    assert formatted == [f"{-1.25e300:.1f}", None]


def test_to_hundredths_matches_python_round(apply):
    inputs = [2.675, 0.125, 0.005, 0.015, -1234.565, 1e300, NAN, INF]
    actual = apply(numbers.to_hundredths, inputs, "double")
    assert repr(actual) == repr([round(value, 2) for value in inputs])


def test_parse_date_text_matches_strptime(apply):
    texts = [
        datetime(2024, 3, 25, 13, 7, 9, 250000, UTC).strftime(fmt)
        for fmt in dates.DATE_FORMATS
    ]
    texts += [
        "2024-3-5",
        "6/7/2024",
        "31/7/2024 1:2:3",
        "MAY 5, 2024",
        "5 mAy 2024",
        "2024-03-10 02:30:00",
    ]
    texts += [
        "2024-01-01T00:10:00.5+05:30",
        "2024-12-31T23:10:00.5-0330",
        "2024-06-01T10:00:00.5Z",
    ]
    texts += [
        "2023-02-29",
        "31/04/2024",
        "13/13/2024",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "soon",
    ]
    texts += [
        " 2024-01-01",
        "2024-01-01\n",
        "24-01-01",
        "Mar 05, 2024",
        "05 March 2024",
        "0000-01-01",
        "",
    ]
    texts += [
        "2024-01-01T10:00:00",
        "2024-01-01T10:00:00Z",
        "2024/01/01 10:00:00.5",
        "Maybe 05, 2024",
    ]

    def parse_with_strptime(text):
        for fmt in dates.DATE_FORMATS:
            try:
                parsed = datetime.strptime(text, fmt)
            except ValueError:
                continue
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            )

    assert apply(dates.parse_date_text, texts) == list(map(parse_with_strptime, texts))


def test_parse_iso_time_truncates_to_microseconds_and_converts_to_utc(apply):
    texts = [
        "2024-03-05T10:00:00.123456789-00:30",
        "2024-03-05",
        "2024-3-5",
        "2024-03-05 10:00",
    ]
    expected = [
        datetime(2024, 3, 5, 10, 30, 0, 123456),
        datetime(2024, 3, 5),
        None,
        None,
    ]
    assert apply(dates.parse_iso_time, texts) == expected


@pytest.mark.parametrize(
    "unit, moment, label",
    [
        (dates.WEEK, datetime(2025, 1, 4, 23, 59), "2024 W52"),
        (dates.WEEK, datetime(2025, 1, 5), "2025 W00"),
        (dates.HOUR, datetime(2024, 3, 10, 2, 30), "Mar 10, 2024 02:00 AM"),
        (
            dates.SECOND,
            datetime(1969, 12, 31, 12, 0, 59, 999999),
            "Dec 31, 1969 12:00:59",
        ),
    ],
)
def test_time_buckets_handle_year_boundary_dst_gap_and_pre_epoch(
    apply, unit, moment, label
):
    def to_bucket_label(value):
        return dates.bucket_label(dates.time_bucket(value, unit), unit)

    assert apply(to_bucket_label, [moment, None], "timestamp_ntz") == [label, None]


def test_parse_date_value_accepts_only_valid_dates_in_supported_formats():
    assert (
        dates.parse_date_value("31/07/2024")
        == dates.parse_date_value("2024-07-31T23:00:00")
        == date(2024, 7, 31)
    )
    assert [
        dates.parse_date_value(value) for value in (None, "", "20240731", "2024-02-30")
    ] == [None] * 4


def test_parse_object_accepts_only_a_single_valid_json_object(apply):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
    ]
    non_objects = ['[{"a":1}]', "null", '"text"', "", None]
    assert apply(json_text.parse_object, malformed + non_objects) == [None] * 12
    assert apply(json_text.parse_object, [" {} ", '{"a":null,"b":{"c":1}}']) == [
        {},
        {"a": None, "b": '{"c":1}'},
    ]


def test_row_as_json_serializes_nested_types_to_valid_json(spark):
    row = (
        [NAN, 1.5],
        (Decimal("1E-9"), b"\xff" * 60),
        {date(2024, 1, 2): INF},
        datetime(2024, 1, 2, tzinfo=UTC),
    )
    schema = "`a.b` array<double>, s struct<d decimal(12,10), b binary>, m map<date,double>, t timestamp"
    df = spark.createDataFrame([row, (None,) * 4], schema)
    populated_row, null_row = map(
        json.loads, values(df.select(json_text.row_as_json(df.schema)))
    )
    assert populated_row == {
        "a.b": [None, 1.5],
        "s": {"d": "0.0000000010", "b": "/" * 80},
        "m": {"2024-01-02": None},
        "t": "2024-01-02T00:00:00+00:00",
    }
    assert null_row == dict.fromkeys(populated_row)


def test_template_renderers_produce_identical_output(spark):
    template = "{{a}}{{  b }}|{{ A }}|{ a }|{{ a b }}|{{{ a }}}|{{ on }} {{ at }}"
    variables = {
        "a": r"$1 \1 {{ b }}",
        "b": None,
        "on": True,
        "at": datetime(2024, 3, 10, 2, 30, 0, 500),
    }
    df = spark.createDataFrame(
        [tuple(variables.values())], "a string, b string, on boolean, at timestamp_ntz"
    )
    vars_json = json.dumps(
        {name: value and str(value) for name, value in variables.items()}
    )
    rendered_df = df.select(
        templates.render_row(template, df.schema),
        templates.render_template_column(
            F.lit(template), json_text.parse_object(F.lit(vars_json))
        ),
    )
    expected = r"$1 \1 {{ b }}None||{ a }|{{ a b }}|{$1 \1 {{ b }}}|True 2024-03-10 02:30:00.000500"
    assert [templates.render(template, variables), *rendered_df.first()] == [
        expected
    ] * 3


def test_redaction_matches_backtracking_reference_regexes(apply):
    # All credentials in this test are fake.
    fragments = [
        "db+x2",
        "9",
        "://",
        "me",
        ":",
        "pw",
        "@",
        "/",
        " ",
        "\n",
        '"',
        "Token",
        "apiKey",
        "=",
        ",",
        "é",
    ]
    fragments += ["-----BEGIN KEY-----", "-----end KEY-----", '": "', "x://a:b@"]
    rng = random.Random(2)
    messages = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    rules = {
        r"([a-z][a-z0-9+.-]*://)[^:@/]+:[^@]+@": r"\1***:***@",
        r"((?:^|[^a-z0-9_])(?:token|api[_-]?key)\s*[=:]\s*)[^\s,;]+": r"\1***",
        r'("[^"]*(?:token|apikey)[^"]*"\s*:\s*")[^"]*"': r'\1***"',
        r"-----BEGIN [^-]+-----[\s\S]+?-----END [^-]+-----": "-----REDACTED PRIVATE KEY-----",
    }
    expected = messages
    for pattern, replacement in rules.items():
        expected = [re.sub(pattern, replacement, text, flags=re.I) for text in expected]
    assert apply(redact, messages) == list(map(redact_message, messages)) == expected


def test_redaction_handles_long_input_quickly_without_truncation(apply):
    # The password in this test is fake.
    padding = "a" * 300_000 + ' "' + "token" * 60_000
    start_time = time.monotonic()
    assert apply(redact, [padding + " password=made-up", None]) == [
        padding + " password=***",
        "",
    ]
    assert time.monotonic() - start_time < 20


def test_uuid5_matches_python_uuid5(apply):
    names = ["", "a/b", "größe/研究 🙂", *map(str, range(40))]
    namespace = uuid.uuid4()
    actual = apply(lambda name: paths.uuid5(F.lit(str(namespace).upper()), name), names)
    assert actual == [str(uuid.uuid5(namespace, name)) for name in names]
    assert apply(lambda name: paths.uuid5(F.lit("no uuid"), name), ["a"]) == [None]


def test_extension_uses_only_the_file_name(apply):
    assert apply(paths.extension, ["v1.2/notes", "a/B.CSV.GZ", "dot.", ".keep"]) == [
        None,
        "gz",
        "",
        "keep",
    ]
