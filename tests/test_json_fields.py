"""Tests for strict parsing of JSON fields from their raw text. All malformed inputs are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from keyferry.functions.json_fields import parse_as, with_parsed_json
from keyferry.operators.decode import classify_messages, decode
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from tests.support.results import rows
from tests.support.tables import START, timestamp_at, frame

CASES = {
    "string": {
        '"plain"': "plain",
        '""': "",
        '" padded "': " padded ",
        r'"tab\t\"quoted\" é😀"': 'tab\t"quoted" é😀',
        "555.10": "555.10",
        "12345678.90": "12345678.90",
        "1e3": "1e3",
        "-0": "-0",
        "123456789012345678901234567890": "123456789012345678901234567890",
        '"true"': "true",
        r'"true"': "true",
        '"[1]"': "[1]",
        r'"{\"a\":1.50}"': '{"a":1.50}',
        '"::"': "::",
        **dict.fromkeys(["true", "false", "null", "[]", '["a"]', '{"v":"a"}']),
    },
    "bigint": {
        "7": 7,
        '"-007"': -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "7.0",
                "7e0",
                '"+7"',
                '" 7"',
                r'"7\n"',
                '"٧"',
                '""',
                "true",
            ]
        ),
    },
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    "decimal(10,2)": {
        "12": Decimal("12.00"),
        "12345678.9": Decimal("12345678.90"),
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "0.0001": Decimal("0.00"),
        "0.004" + "9" * 60: Decimal("0.00"),
        '"' + "0" * 60 + '1.5"': Decimal("1.50"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e2", '"1E2"', '"1,50"', '".5"', '"5."', '"NaN"']
        ),
    },
    "timestamp": {
        "1740988800000000": START,
        '"1740988800120000"': timestamp_at(0.12),
        '"2025-03-03T08:00:00Z"': START,
        '"2025-03-03 08:00:00.12"': timestamp_at(0.12),
        '"2025-03-03T13:30:00.000001+05:30"': timestamp_at(0.000001),
        '"2025-03-03T07:00:00-01:00"': START,
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        '"0001-01-01T00:00:00Z"': datetime.min.replace(tzinfo=UTC),
        '"9999-12-31T23:59:59.999999Z"': datetime.max.replace(tzinfo=UTC),
        **dict.fromkeys(
            [
                '"2025-03-03"',
                '"2025-03-03T08:00"',
                '"2025-02-30T08:00:00Z"',
                '"2025-03-03T24:00:00Z"',
            ]
        ),
        **dict.fromkeys(
            [
                '"2025-03-03T08:00:00.1234567Z"',
                '"2025-03-03T08:00:00+0530"',
                "1.5",
                '"now"',
            ]
        ),
        **dict.fromkeys(
            [
                '"0000-12-31T00:00:00Z"',
                '"0001-01-01T00:00:00+01:00"',
                "253402300800000000",
            ]
        ),
    },
}


@pytest.mark.parametrize("column_type", CASES)
def test_parses_values_by_column_type(spark, column_type):
    templates = ['{{"v":{}}}', '{{ "a" : "x\\":1.0," ,\n"v"\t: {} , "b":[1.0] }}']
    input_rows = [
        (value, template.format(value))
        for value in CASES[column_type]
        for template in templates
    ]
    parsed_df = with_parsed_json(
        frame(spark, "value string, text string", input_rows), "text", "fields"
    )
    actual = rows(parsed_df.selectExpr("value", parse_as("fields['v']", column_type)))
    assert set(actual) == set(CASES[column_type].items())


def test_duplicate_json_key_returns_one_of_its_values(spark):
    parsed_df = with_parsed_json(
        frame(spark, "text string", [('{"v":1,"V":3,"v":2}',)]), "text", "fields"
    )
    assert rows(parsed_df.selectExpr(parse_as("fields['v']", "int"))) in (
        [(1,)],
        [(2,)],
    )


def test_long_strings_are_not_truncated(spark):
    value = '[\\"é:' * 200_000
    parsed_df = with_parsed_json(
        frame(spark, "text string", [(json.dumps({"v": value}),)]), "text", "fields"
    )
    assert rows(parsed_df.selectExpr(parse_as("fields['v']", "string"))) == [(value,)]


def test_malformed_envelope_detection_matches_strict_parser(spark):
    rng = random.Random(3)
    valid_envelope = '{"before":null,"after":{"id":7,"status":"true","total_amount":1.50,"t":[{}]},"source":{"a":1},"op":"u"}'

    def corrupt(text):
        position = rng.randrange(len(text) + 1)
        token = rng.choice(
            [*"{}[]\":,\\' \t\n0.-e/", "", "", "null", "NaN", "}{", ",null]", ",null]}"]
        )
        return text[:position] + token + text[position + rng.choice([0, 0, 1, 4]) :]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    payloads = sorted(
        {corrupt(valid_envelope) for _ in range(4000)}
        | {corrupt(corrupt(valid_envelope)) for _ in range(4000)}
    )
    payloads += [
        valid_envelope + suffix
        for suffix in (",null]}", ",null]", "]", "]}", "," + valid_envelope)
    ]
    log_df = frame(
        spark,
        CHANGE_LOG_SCHEMA,
        [
            ("postgres.public.orders", 0, n, None, text, START)
            for n, text in enumerate(payloads)
        ],
    )
    expected = {text for text in payloads if not is_json_object(text)}
    for classified_df in (
        classify_messages(log_df),
        decode(log_df),
        decode(log_df, whole_image=True),
    ):
        rejected_df = classified_df.filter("reason = 'undecodable'")
        assert {text for (text,) in rows(rejected_df, "msg_value")} == expected
    malformed_df = with_parsed_json(log_df, "msg_value", "fields").filter(
        "fields IS NULL"
    )
    assert {text for (text,) in rows(malformed_df, "msg_value")} == expected


def test_allows_arbitrary_whitespace_before_colon(spark):
    text = '{"phone"%s: 555.10, "amount"%s:12345678.90}' % (" " * 256, "\n" * 5000)
    parsed_df = with_parsed_json(
        frame(spark, "text string", [(text,)]), "text", "fields"
    )
    result_df = parsed_df.selectExpr(
        parse_as("fields['phone']", "string"),
        parse_as("fields['amount']", "decimal(12,2)"),
    )
    assert rows(result_df) == [("555.10", Decimal("12345678.90"))]


def test_message_with_deeply_nested_extra_field_is_decoded_or_dead_lettered(spark):
    text = '{"after":{"extra":%s,"id":7,"status":"PAID"},"op":"u"}' % (
        "[" * 1100 + "]" * 1100
    )
    log_df = frame(
        spark, CHANGE_LOG_SCHEMA, [("postgres.public.orders", 0, 0, None, text, START)]
    )
    assert rows(classify_messages(log_df), "kind", "id") == [("change", 7)]
    assert rows(decode(log_df), "kind", "id") == [("change", 7)]
    # Spark cannot extract values nested over 1,000 levels deep, so decoding the full row image dead-letters the message.
    assert rows(decode(log_df, whole_image=True), "kind", "reason") == [
        ("dead_letter", "undecodable")
    ]
