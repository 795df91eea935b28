"""Tests for the text, timestamp, count and rendering column functions. Edge-case and malformed values are synthetic."""

import json
from datetime import UTC, date, datetime
from urllib.parse import quote_plus

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.functions import json_values, rendering, text, times
from postlake.functions.engagement import engagement_count
from postlake.schemas import POST_FIELDS
from postlake.tables import create_small_df
from tests.helpers import at, collect_dicts, post, table, collect_sorted_tuples

few_examples = settings(max_examples=8, deadline=None, database=None)
texts = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from(text.WHITESPACE_CHARS)),
    min_size=20,
    max_size=40,
)


def evaluate(spark, expression, values, data_type="string"):
    """Apply the column expression to each value and return a dict of value to result."""
    df = create_small_df(spark, [(value,) for value in values], {"value": data_type})
    return {
        row["value"]: row["result"]
        for row in collect_dicts(df.withColumn("result", expression("value")))
    }


def evaluate_json(spark, expression, values):
    documents = create_small_df(
        spark,
        [(f'{{"key": {value}}}', value) for value in values],
        {"json": "string", "value": "string"},
    )
    parsed = json_values.with_json_object(documents, "json", "document")
    return {
        row["value"]: row["result"]
        for row in collect_dicts(
            parsed.select("value", expression("document", "$.key").alias("result"))
        )
    }


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


@few_examples
@given(texts)
def test_strip_and_normalize_whitespace_match_python(spark, values):
    results = evaluate(
        spark,
        lambda value: F.array(text.strip(value), text.normalize_whitespace(value)),
        values,
    )
    assert results == {
        value: [value.strip(), " ".join(value.split())] for value in values
    }


def test_has_content_is_false_only_for_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    assert evaluate(spark, text.has_content, characters) == {
        value: not value.isspace() for value in characters
    }


@few_examples
@given(texts)
def test_form_encoding_matches_python(spark, values):
    values = [*values, "taxa~zulme* & %7E+ç"]
    assert evaluate(spark, text.form_encode, values) == {
        value: quote_plus(value) for value in values
    }


def test_words(spark):
    expected = {
        "Ação_já, 2026! d'Orvaz 🔥": ["ação", "já", "2026", "d", "orvaz"],
        "***": [],
        None: None,
    }
    assert evaluate(spark, text.words, expected) == expected


def test_hashtags(spark):
    expected = {
        "#Ação #AÇÃO #a_1.": ["ação", "a_1"],
        "a#b _#c é#d": [],
        "##x #y#z # w": ["x", "y"],
        "𝐀#no 🔥#yes": ["yes"],
    }
    assert evaluate(spark, text.hashtags, expected) == expected


def test_mentions(spark):
    expected = {
        "@Ana. (@b-c.example...) é@d": ["Ana", "b-c.example", "d"],
        "a@b.example .@c @... @": [],
        "@@a @b@c": ["a", "b"],
    }
    assert evaluate(spark, text.mentions, expected) == expected


def test_link_hosts(spark):
    expected = {
        "HTTPS://WWW.A.example./x http://a.example:80": ["a.example"],
        "http://www.www.b.example http://www. http://... https:// ftp://c.example": [
            "www.b.example",
            "www",
        ],
    }
    assert evaluate(spark, text.link_hosts, expected) == expected


def test_parse_iso_time(spark):
    valid = {
        "2026-04-01": utc_datetime(2026, 4, 1),
        "2026-04-01 12:00": utc_datetime(2026, 4, 1, 12),
        "2026-04-01T12:00Z": utc_datetime(2026, 4, 1, 12),
        "2026-04-01T23:30:00-03:00": utc_datetime(2026, 4, 2, 2, 30),
        "2026-04-01T00:00-00:30": utc_datetime(2026, 4, 1, 0, 30),
        "2026-04-01T23:59+23:59": utc_datetime(2026, 4, 1),
        "2026-03-08T02:30:00.1234569": utc_datetime(2026, 3, 8, 2, 30, 0, 123456),
        "0001-01-01T00:00:00Z": utc_datetime(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "ontem",
        "2026",
        "12:00:00",
        "2026-02-30",
        "2026-04-01Z",
        "2026-04-01T12",
        "20260401",
    ]
    invalid += [
        " 2026-04-01",
        "2026-04-01\n",
        "2026-04-01T24:00",
        "2026-04-01T12:00:60",
        "0000-01-01",
        "2026-4-1",
    ]
    invalid += [
        "2026-04-01T12:00+0300",
        "2026-04-01T12:00:00.",
        "9999-12-31T23:59-01:00",
    ]
    assert evaluate(
        spark, times.parse_iso_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@few_examples
@given(st.lists(st.datetimes(timezones=st.just(UTC)), min_size=20, max_size=40))
def test_iso_format_matches_python_and_round_trips(spark, timestamps):
    timestamps = [
        *timestamps,
        utc_datetime(2026, 3, 8, 2, 30),
        utc_datetime(2026, 11, 1, 4, 0, 0, 100000),
        utc_datetime(1969, 12, 31, 23, 59, 59, 1),
    ]

    def format_and_parse(value):
        formatted = times.format_iso_timestamp(value)
        return F.struct(
            formatted.alias("text"),
            times.parse_iso_time(formatted).alias("back"),
            times.utc_day(value).alias("day"),
        )

    expected = {
        value: {"text": value.isoformat(), "back": value, "day": value.date()}
        for value in timestamps
    }
    assert evaluate(spark, format_and_parse, timestamps, "timestamp") == expected


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        at(): date(2026, 1, 5),
        at(microseconds=-1): date(2025, 12, 29),
        at(days=6.9): date(2026, 1, 5),
    }
    assert evaluate(spark, times.utc_week, expected, "timestamp") == expected


def test_epoch_seconds_must_be_json_numbers(spark):
    expected = {
        "1700000000.5": utc_datetime(2023, 11, 14, 22, 13, 20, 500000),
        "1.7e9": utc_datetime(2023, 11, 14, 22, 13, 20),
    }
    expected |= {"-1": utc_datetime(1969, 12, 31, 23, 59, 59)}
    expected |= dict.fromkeys(
        ['"1700000000"', "true", "null", "[1]", "1e30", "1e999", "999999999999"]
    )
    parsed = evaluate_json(
        spark,
        lambda *args: times.from_epoch_seconds(json_values.json_number(*args)),
        expected,
    )
    assert parsed == expected


def test_json_count(spark):
    expected = {
        "true": 1,
        "false": 0,
        "-5": -5,
        "3.9": 3,
        "-3.9": -3,
        "2e3": 2000,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [
            "null",
            "[1]",
            "{}",
            '"-5"',
            '"+5"',
            '"1.5"',
            '""',
            '"٣"',
            "1e30",
            str(2**63),
            f'"{2**63}"',
        ]
    )
    assert evaluate_json(
        spark, json_values.json_count, [*expected, '"\xa07 "']
    ) == expected | {'"\xa07 "': None}
    with_strings = evaluate_json(
        spark,
        lambda *args: json_values.json_count(*args, True),
        [*expected, '"\xa07 "'],
    )
    assert with_strings == expected | {'"\xa07 "': 7}


def test_json_flag(spark):
    expected = dict.fromkeys(
        ["null", "false", "0", "0.00", "-0e0", '""', "[]", "{ }"], False
    )
    expected |= dict.fromkeys(
        ["true", '"false"', '"0"', '"null"', "0.1", "[0]", '{"a": null}'], True
    )
    assert evaluate_json(spark, json_values.json_flag, expected) == expected
    assert evaluate_json(
        spark, lambda document, _: json_values.json_flag(document, "$.absent"), ["1"]
    ) == {"1": None}


def test_with_json_object_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' \n{"a": [1]}\r', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[]",
        "null",
        '"{}"',
        '{"a":',
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    df = create_small_df(
        spark, [(value,) for value in valid + invalid], {"json": "string"}
    )
    parsed = json_values.with_json_object(df, "json", "document").where(
        "document IS NOT NULL"
    )
    assert sorted(row.json for row in parsed.select("json").collect()) == sorted(valid)


def test_objects_exceeding_primary_parser_limits_are_parsed_unless_malformed(spark):
    def build_nested_json(depth, innermost):
        return '[{"]\\"": ' * depth + innermost + ', "{": 1}, "["]' * depth

    digits = "9" * 1100
    oversized = [
        digits,
        f"-0.{digits}e3",
        "[" * 1100 + "]" * 1100,
        build_nested_json(499, '[], "b": {}'),
        build_nested_json(60_000, "0"),
    ]
    malformed = [
        build_nested_json(600, "oops"),
        build_nested_json(600, "0")[:-1],
        "[" * 1100 + "}" * 1100,
        f"{digits}x",
        f"{digits}}} {{",
    ]
    rows = [
        (n, f'{{"before": "[[", "extra": {value}, "after": [{n}]}}')
        for n, value in enumerate(oversized + malformed)
    ]
    df = create_small_df(spark, rows, {"n": "int", "json": "string"}).repartition(2)
    parsed = json_values.with_json_object(df, "json", "document").where(
        "document IS NOT NULL"
    )
    columns = (
        json_values.json_text("document", path) for path in ("$.before", "$.after[0]")
    )
    assert collect_sorted_tuples(parsed.select("n", *columns)) == [
        (n, "[[", str(n)) for n in range(len(oversized))
    ]


def test_engagement_count_parses_labels(spark):
    expected = {
        None: 0,
        "": 0,
        " 12 ": 12,
        "1,2 mil": 1200,
        "1,2\xa0MIL": 1200,
        "3.4K": 3400,
        "2 mi": 2_000_000,
    }
    expected |= {
        "1.5M": 1_500_000,
        "1 234": 1234,
        "-2,5k": -2500,
        "1e3": 1000,
        ".5k": 500,
        "5.": 5,
    }
    quirks = {
        "1.234": 1,
        "1,234": 1,
        "4,1 mi": 4_099_999,
        "1.234.567": 1_234_567,
        "1.234,5 mil": 12345,
        "2 bi": 2,
    }
    quirks |= {
        "1.5d": 15,
        "mil": 0,
        "abc": 0,
        "nan": 0,
        "infinity": 0,
        "1kk": 1,
        "1\xa0234": 1234,
    }
    overflows = dict.fromkeys(["1e19", "1e999", str(2**63), "9.9.9" * 7])
    assert (
        evaluate(spark, engagement_count, expected | quirks | overflows)
        == expected | quirks | overflows
    )


def test_json_line_preserves_all_keys_in_order(spark):
    original = post(
        text='"é"\n\\\u2028🔥\x01',
        created_at=at(microseconds=10),
        score=-(2**63),
        nsfw=False,
    )
    line = (
        table(spark, "lake_posts", [original]).select(rendering.json_line()).first()[0]
    )
    iso_timestamps = {
        "created_at": "2026-01-05T00:00:00.000010+00:00",
        "collected_at": "2026-01-05T00:00:00+00:00",
    }
    assert json.loads(line) == original | iso_timestamps
    assert list(json.loads(line)) == list(POST_FIELDS)
    assert "\n" not in line and "é" in line and "\u2028🔥" in line


def test_text_block_renders_zero_and_false_and_skips_nulls(spark):
    posts = table(
        spark,
        "lake_posts",
        [post(text="a\nb", author_username="", score=0, nsfw=False, content_id="")],
    )
    assert posts.select(rendering.render_numbered_block()).first()[0].split("\n") == [
        "[1]",
        "fonte=x",
        "post_id=p",
        "autor=Ana",
        "usuario=desconhecido",
        "data=desconhecida",
        "texto=a",
        "b",
        "url=",
        "score=0",
        "cid=",
        "nsfw=False",
        "coletado_em=2026-01-05T00:00:00+00:00",
    ]
