"""Tests for request body validation. The invalid bodies are synthetic."""

from paywarden.operators.requests import REQUEST_FIELDS, parse_requests
from tests.building import body, requests


def parse_request_bodies(spark, bodies):
    requests_df = requests(
        spark, *((request_id, 0, text) for request_id, text in enumerate(bodies))
    )
    return sorted(parse_requests(requests_df).collect(), key=lambda row: row.request_id)


def test_invalid_bodies_are_rejected_with_all_fields_null(spark):
    bodies = [
        *(None, "", " ", "null", "7", "{}", '"text"', f"[{body()}]"),
        *(
            body()[:-1],
            body()[:-1] + ",}",
            body() + "}",
            body() + " junk",
            body() + body(),
            body() + "]",
        ),
        *(
            f"{body()},{body()}",
            body() + ',{"seal":"0"}]',
            "null," + body(),
            body() + ",",
            "," + body(),
        ),
        *(body() + ',"more":1', body().replace('"', "'"), body(note='{"a":')),
        *(body(type=text) for text in (None, "null", "5", "true", '["TRANSFER"]')),
        *(
            body(amount=text)
            for text in (
                None,
                "null",
                "true",
                "[1]",
                '{"a":1}',
                '""',
                '"abc"',
                '"1d"',
                '"0x10"',
            )
        ),
        *(
            body(amount=text)
            for text in (
                "NaN",
                '"NaN"',
                '"Infinity"',
                "01",
                "+1",
                "1e16",
                "-1e16",
                "1e999",
            )
        ),
        body(amount=None, Amount="1"),
        body(amount=None, note='{"amount":1}'),
        *(
            body(account_tx_count=text)
            for text in (
                "null",
                "2.5",
                '"2.5"',
                "true",
                "9223372036854775808",
                "1e-25",
                '""',
            )
        ),
    ]
    for text, row in zip(bodies, parse_request_bodies(spark, bodies), strict=True):
        assert (row.reject_reason, *(row[name] for name in REQUEST_FIELDS)) == (
            "invalid",
            *[None] * 8,
        ), text


def test_valid_bodies_preserve_unrounded_values(spark):
    cases = [
        (
            body(),
            {
                "type": "TRANSFER",
                "amount": 10.0,
                "account_tx_count": 1,
                "account_cashout_count": 0,
            },
        ),
        (f" \n{body(amount=' \t-0.123456789\n')}\r\n", {"amount": -0.123456789}),
        (body(amount='"1.5e3"'), {"amount": 1500.0}),
        (body(amount="9999999999999998"), {"amount": 9999999999999998.0}),
        (body(type='"CASH\\u005fOUT"'), {"type": "CASH_OUT"}),
        (body(note='{"amount":1,"k":[{"a":1,"a":"}"}]}', seal="1"), {"amount": 10.0}),
        (
            body(account_tx_count='"12"', account_cashout_count="3.0"),
            {"account_tx_count": 12, "account_cashout_count": 3},
        ),
        (
            body(account_tx_count="1e2", account_cashout_count="-4"),
            {"account_tx_count": 100, "account_cashout_count": -4},
        ),
        (body(account_tx_count="9223372036854775807"), {"account_tx_count": 2**63 - 1}),
    ]
    for (text, expected), row in zip(
        cases, parse_request_bodies(spark, [text for text, _ in cases]), strict=True
    ):
        assert row.reject_reason is None, text
        assert {name: row[name] for name in expected} == expected


def test_other_types_are_valid_but_unsupported(spark):
    types = ["PAYMENT", "transfer", "TRANSFER ", "", "5", "null", "[]"]
    rows = parse_request_bodies(spark, [body(type=f'"{name}"') for name in types])
    assert [(row.reject_reason, row.type, row.amount) for row in rows] == [
        ("unsupported_type", name, 10.0) for name in types
    ]


def test_amount_limit_uses_exact_value_and_ignored_fields_have_no_size_limit(spark):
    boundary_amounts = (
        "9999999999999999.99",
        '"-9999999999999999.999"',
        '"0.99999999999999999e16"',
    )
    valid = [body(amount=text) for text in boundary_amounts]
    valid += [
        body(note="[" * 20_000 + "]" * 20_000),
        body(note="7" * 1200),
        body(amount="1." + "0" * 1200),
    ]
    invalid = [
        body(amount=text)
        for text in (
            "10000000000000000",
            "-10000000000000000.9",
            "1.00000000000000009e16",
        )
    ]
    assert [
        row.reject_reason for row in parse_request_bodies(spark, valid + invalid)
    ] == [None] * 6 + ["invalid"] * 3
