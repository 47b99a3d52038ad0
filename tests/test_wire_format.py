"""Tests for event JSON validation and decoding. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
from random import Random

import pytest

from minutebook.operators import decode, ingest
from tests.rows import (
    at,
    collect_dicts,
    frame,
    message,
    payload,
    request,
    collect_tuples,
)

COMPASS_EMOJI = "\U0001f9ed"


def validate_request_bodies(spark, bodies):
    return ingest.validate_requests(
        frame(spark, "ingest_requests", map(request, range(len(bodies)), bodies))
    )


def decode_payloads(spark, payloads):
    decoded_df = decode.decode_payloads(
        frame(spark, "log_messages", map(message, range(len(payloads)), payloads))
    )
    return collect_dicts(decoded_df.orderBy("log_offset"))


def test_each_validation_rule_reports_invalid_field(spark):
    expected = {
        '{"type":"view"}': [],
        '{"type":" ","extra":null}': [],
        "{}": ["type"],
        '{"Type":"view"}': ["type"],
        '{"type":5}': ["type"],
        '{"type":"","value":"not-a-number"}': ["type", "value"],
        '{"type":null,"type":"view"}': [],
        '{"type":"view","typ\\u0065":null}': ["type"],
        '{"type":"view","value":"12"}': ["value"],
        '{"type":"view","value":true}': ["value"],
        '{"type":"view","value":1e999}': ["value"],
        '{"type":"view","value":-1.5e300}': [],
        '{"occurredAt":null,"value":null,"type":null,"tenantId":null,"eventId":null}': [
            "eventId",
            "tenantId",
            "type",
            "value",
            "occurredAt",
        ],
        json.dumps(
            {"type": COMPASS_EMOJI * 32, "tenantId": "é" * 64, "eventId": "x" * 128}
        ): [],
        json.dumps(
            {"type": COMPASS_EMOJI * 33, "tenantId": "t" * 65, "eventId": "x" * 129}
        ): ["eventId", "tenantId", "type"],
        "[3]": ["event"],
        "[null]": ["event"],
        '[[{"type":"view"}]]': ["event"],
    }
    validations = collect_tuples(
        ingest.explode_event_validations(
            validate_request_bodies(spark, list(expected))
        ),
        "request_id",
        "valid",
        "bad_fields",
    )
    assert validations == [
        (index, not fields, fields) for index, fields in enumerate(expected.values())
    ]


def test_ingest_accepts_only_valid_utc_timestamps(spark):
    expected = {
        "2026-03-02T10:15:07Z": True,
        "2024-02-29T23:59:59.1234567890123Z": True,
        "2026-02-29T10:15:07Z": False,
        "2026-13-01T10:15:07Z": False,
        "2026-03-02T24:00:00Z": False,
        "2026-03-02T10:15:60Z": False,
        "2026-03-02T10:15:07+00:00": False,
        "2026-03-02T10:15:07": False,
        "2026-03-02T10:15Z": False,
        "2026-03-02T10:15:07.Z": False,
        "2026-03-02 10:15:07Z": False,
        "2026-03-02T10:15:07Z\n": False,
        "2026-03-02": False,
    }
    bodies = [{"type": "view", "occurredAt": timestamp} for timestamp in expected]
    validations_df = ingest.explode_event_validations(
        validate_request_bodies(spark, bodies)
    )
    assert collect_tuples(validations_df, "request_id", "valid") == list(
        enumerate(expected.values())
    )


def test_request_is_accepted_or_rejected_atomically(spark):
    valid_event = {"type": "view"}
    cases = [
        (valid_event, (202, 1, None)),
        ([valid_event] * 1000, (202, 1000, None)),
        (' \n[ {"type" : "view"} ]\t', (202, 1, None)),
        ([valid_event] * 1001, (400, 0, "invalid_event")),
        ([], (400, 0, "invalid_event")),
        ([valid_event, {"type": ""}, valid_event], (400, 0, "invalid_event")),
        ("null", (400, 0, "invalid_event")),
        ('"view"', (400, 0, "invalid_event")),
        (None, (400, 0, "invalid_json")),
        ("", (400, 0, "invalid_json")),
        ('{"type":"view"} trailing', (400, 0, "invalid_json")),
        ('{"type":"view"}]', (400, 0, "invalid_json")),
        ('{"type":"view"},1', (400, 0, "invalid_json")),
        ('{"type":"view",}', (400, 0, "invalid_json")),
        ('{"type":"vi\tew"}', (400, 0, "invalid_json")),
    ]
    responses = collect_tuples(
        ingest.build_responses(
            validate_request_bodies(spark, [body for body, _ in cases])
        )
    )
    assert responses == [
        (index, *expected) for index, (_, expected) in enumerate(cases)
    ]


def test_json_validation_matches_python_parser_on_fuzzed_bodies(spark):
    rng, bodies = Random(6), []
    for _ in range(5000):
        characters = list(
            rng.choice(
                [
                    payload("a\\b"),
                    f"[{payload('a', value=-1.5e-3)}, null, [true]]",
                    "10",
                    '"s"',
                ]
            )
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.choice([rng.randrange(len(characters)), len(characters)])
            characters[position : position + rng.randint(0, 1)] = rng.choice(
                '{}[],:"\\ \t\n\x00\xa0-+.0eE/'
            )
        bodies.append("".join(characters))

    def is_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    responses = collect_tuples(
        ingest.build_responses(validate_request_bodies(spark, bodies)),
        "request_id",
        "error",
    )
    assert [
        body
        for body, (_, error) in zip(bodies, responses)
        if is_json(body) == (error == "invalid_json")
    ] == []


def test_dead_letter_reason_is_first_failed_rule(spark):
    expected = {
        None: None,
        payload("a"): None,
        payload("", type="", value=None, tenantId=5): None,
        "": "not_object",
        f"[{payload('a')}]": "not_object",
        payload("a") + "}": "not_object",
        payload(7, type=None): "bad_event_id",
        payload("a", type=None, value="1"): "bad_type",
        payload("a", value="1", occurredAt="soon"): "bad_value",
        payload("a", occurredAt="not-a-date"): "bad_time",
        payload("a", occurredAt="2026-03-02Z"): "bad_time",
        payload("a", occurredAt="2026-03-02T10:00:00+24:00"): "bad_time",
    }
    assert [row["reason"] for row in decode_payloads(spark, list(expected))] == list(
        expected.values()
    )


def test_decode_accepts_dates_and_utc_offsets_and_truncates_to_milliseconds(spark):
    expected = {
        "2026-03-02": at(hours=-10),
        "2026-03-02T10:15:59.9999999Z": at(15, seconds=59, milliseconds=999),
        "2026-03-02T12:00:00.5+02:00": at(milliseconds=500),
        "2026-03-02T04:30:00-05:30": at(),
        "2026-03-03T09:59:00+23:59": at(),
    }
    rows = decode_payloads(
        spark, [payload("a", occurredAt=timestamp) for timestamp in expected]
    )
    assert [row["occurred_at"] for row in rows] == list(expected.values())


@pytest.mark.parametrize(
    "member, limit",
    [
        (lambda size: '"x": ' + "[" * size + "]" * size, 998),
        (lambda size: '"value": 1.' + "1" * (size - 1), 1_000),
        (lambda size: f'"{"k" * size}": 1', 50_000),
    ],
    ids=["nesting", "digits", "key"],
)
def test_parser_enforces_documented_limits(spark, member, limit):
    bodies = [f'{{"type": "a", {member(size)}}}' for size in (limit, limit + 1)]
    assert collect_tuples(
        validate_request_bodies(spark, bodies), "request_id", "error"
    ) == [(0, None), (1, "invalid_json")]


def test_unpaired_surrogate_decodes_to_question_mark(spark):
    messages = [
        message(offset, payload(event_id))
        for offset, event_id in enumerate(["a" + chr(0xD800), chr(0x1F600)])
    ]
    decoded_df = decode.decode_payloads(frame(spark, "log_messages", messages))
    assert collect_tuples(decoded_df, "log_offset", "event_id") == [
        (0, "a?"),
        (1, chr(0x1F600)),
    ]
