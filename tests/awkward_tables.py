"""Generators for small, schema-valid tables that exercise edge cases.

Timestamps are coarse-grained, so ties and exact boundary values are common. Delivery order is independent of arrival
order, IDs can be negative or very large, and keys are skewed: one ID, tenant and batch each cover a third of the rows.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from random import Random

from tests.rows import at

TYPES = [
    "view",
    "View",
    "view ",
    "",
    "café",
    "café",
    "\U0001f9ed",
    "～",
    'a"b\\c\n',
    "buy",
    "pay",
]
TENANTS = ["acme", "Acme", "demo", None, "", "zeta", "eta", "theta"]
VALUES = [
    None,
    0.0,
    -0.0,
    1.0,
    1.0,
    -2.5,
    0.1,
    0.0000005,
    -0.0000015,
    123456.7890125,
    1e-9,
]
SUBSCRIPTIONS = [
    ("rollup-main", "usage.live"),
    ("rollup-main", "usage.backfill"),
    ("tap", "usage.live"),
    ("tap", "gone"),
]
EXTREME_TIMESTAMPS = [
    datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc) for year in (1969, 2035)
]

# These JSON payloads are synthetic test data, and many are intentionally malformed.
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"view"',
    "[]",
    "{}",
    "[[]]",
    "[null]",
    '{"type":"view"} x',
    '{"type":"view"}]',
    '{"type":"view"},{"type":"view"}',
    '{"type":"view"}\n{"type":"view"}',
    '{"type":"view",}',
    "{'type':'view'}",
    '{"type":"view","value":NaN}',
    '[{"type":"view"}',
]
EDGE_CASE_JSON_FIELDS = [
    '"eventId":null',
    '"eventId":7',
    '"eventId":""',
    f'"eventId":"{"x" * 129}"',
    f'"tenantId":"{chr(0x1F9ED) * 32}"',
    f'"tenantId":"{chr(0x1F9ED) * 33}"',
    '"tenantId":["a"]',
    '"type":""',
    '"type":true',
    '"typ\\u0065":"escaped"',
    '"Type":"x","context":{"type":1,"type":2},"a.b":null,"a.b":1,"":0',
    '"value":"12"',
    '"value":null',
    '"value":true',
    '"value":1e999',
    '"value":-2.5E+3',
    '"occurredAt":"2026-02-30T10:00:00Z"',
    '"occurredAt":"2026-03-02T24:00:00Z"',
    '"occurredAt":"2026-03-02T10:00:60Z"',
    '"occurredAt":"2026-03-02T10:00:59.9999999999Z"',
    '"occurredAt":"1969-12-31T23:59:59.9999Z"',
    '"occurredAt":"2026-03-02T10:00:00.5-05:30"',
    '"occurredAt":"2026-03-02T10:00:00+23:59"',
    '"occurredAt":"2026-03-02T10:00:00Z\\n"',
    '"occurredAt":"2026-03-02T10:00:00.Z"',
    '"occurredAt":"2026-03-02T10:00Z"',
    '"occurredAt":"2026-03-02"',
    '"occurredAt":1772445600000',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    dice = Random(seed)
    builders = (
        ingest_requests,
        log_messages,
        event_deliveries,
        batch_attempts,
        processed_events,
        stored_rollups,
        offset_probes,
        offset_commits,
        events,
    )
    tables = {builder.__name__: builder(dice) for builder in builders}
    return tables | {
        "dead_letter_fixes": dead_letter_fixes(dice, tables["log_messages"])
    }


def ingest_requests(dice: Random) -> list[dict]:
    bodies = [_random_event_json(dice) for _ in range(120)]
    bodies += [
        f" [{' , '.join(_random_event_json(dice) for _ in range(dice.randint(1, 3)))}]\n"
        for _ in range(80)
    ]
    bodies += [json.dumps([{"type": "view"}] * size) for size in (1000, 1001)]
    bodies += INVALID_PAYLOADS + ['{"type":"view"}'] * 100
    return [
        {
            "request_id": request_id,
            "received_at": _random_timestamp(dice),
            "producer": dice.choice([None, "unknown", "kit/1"]),
            "body": body,
            "duration_s": dice.choice([None, 0.0005, 0.001, 0.25, 1.0, dice.random()]),
        }
        for request_id, body in zip(_random_ids(dice, len(bodies)), bodies)
    ]


def log_messages(dice: Random) -> list[dict]:
    rows = []
    partitions = [
        ("usage.live", 0, 1100, 700),
        ("usage.live", 1, 60, 60),
        ("usage.backfill", 1, 90, 0),
    ]
    for topic, partition, message_count, clean_count in partitions:
        offset = dice.choice([0, 2**33])
        for index in range(message_count):
            is_clean = index < clean_count
            payload = (
                dice.choice(INVALID_PAYLOADS)
                if not is_clean and dice.random() < 0.1
                else _random_event_json(dice, is_clean)
            )
            position = {
                "topic": topic,
                "partition_id": partition,
                "log_offset": offset,
                "appended_at": _random_timestamp(dice),
            }
            content = {
                "msg_key": dice.choice([None, _random_event_id(dice)]),
                "payload": dice.choice([None] + [payload] * 20),
            }
            rows += [position | content] * dice.choice([1, 1, 1, 2])
            offset += dice.choice([1, 1, 1, 2, 9])
    return dice.sample(rows, len(rows))


def event_deliveries(dice: Random) -> list[dict]:
    rows = []
    for seq in _random_ids(dice, 1300):
        arrived_at = _random_timestamp(dice)
        occurred_at = arrived_at - timedelta(
            minutes=dice.choice([0, 0, 0, 1, 2, 6, 10, 11, 61, 1500, -3])
        )
        rows.append(
            {
                "seq": seq,
                "batch_id": _random_batch_id(dice),
                "event_id": _random_event_id(dice),
                "tenant_id": dice.choice(TENANTS + ["acme"] * 3),
                "event_type": dice.choice(TYPES + ["view"] * 15),
                "value": dice.choice(VALUES),
                "occurred_at": dice.choice(
                    EXTREME_TIMESTAMPS + [at(200)] * 8 + [occurred_at] * 60
                ),
                "arrived_at": arrived_at,
            }
        )
    return rows


def batch_attempts(dice: Random) -> list[dict]:
    return [
        {
            "attempt_id": attempt_id,
            "batch_id": _random_batch_id(dice) * dice.choice([1, 1, 1, -1]),
            "started_at": _random_timestamp(dice),
            "duration_s": dice.choice([None, 0.005, 2.5, dice.random()]),
            "outcome": dice.choice(
                ["ok", "failed_before_commit", "failed_after_commit"]
            ),
            "error_text": dice.choice([None, "timeout", "disk full"]),
        }
        for attempt_id in _random_ids(dice, 400)
    ]


def processed_events(dice: Random) -> list[dict]:
    one_day_ago = datetime(2026, 3, 1, 15, 20, 30, tzinfo=timezone.utc)
    timestamps = [None, one_day_ago, one_day_ago - timedelta(microseconds=1), at()]
    ids = sorted({_random_event_id(dice) for _ in range(300)})
    return [
        {
            "event_id": event_id,
            "shard_id": dice.randint(0, 2),
            "claimed_at": dice.choice(timestamps),
        }
        for event_id in ids
    ]


def stored_rollups(dice: Random) -> list[dict]:
    timestamps = [_random_timestamp(dice) for _ in range(500)] + EXTREME_TIMESTAMPS
    keys = sorted(
        {
            (dice.randint(1, 3), f"{ts:%Y-%m-%dT%H:%M}:00.000Z", dice.choice(TYPES))
            for ts in timestamps
        }
    )
    return [
        {
            "shard_id": shard,
            "bucket": bucket,
            "event_type": event_type,
            "event_count": dice.randint(1, 2),
            "total": 1.0,
        }
        for shard, bucket, event_type in keys
    ]


def offset_probes(dice: Random) -> list[dict]:
    rows = [
        {
            "topic": dice.choice(
                ["usage.live", "usage.live", "usage.backfill", "unread"]
            ),
            "partition_id": dice.choice([0, 0, 1, 5]),
            "probed_at": _random_timestamp(dice),
            "end_offset": dice.choice([None, 0, 40, 4999, 5000, 5040, 2**33 + 50]),
        }
        for _ in range(500)
    ]
    return rows + rows[:30]


def offset_commits(dice: Random) -> list[dict]:
    return [
        dict(
            zip(
                ("consumer_group", "topic"),
                dice.choice(SUBSCRIPTIONS + SUBSCRIPTIONS[:1] * 4),
            )
        )
        | {
            "commit_id": commit_id,
            "partition_id": dice.choice([0, 0, 0, 1, 7]),
            "committed_at": _random_timestamp(dice),
            "committed_offset": dice.choice(
                [-1, 0, 40, dice.randint(0, 6000), 2**33 + dice.randint(0, 3000)]
            ),
        }
        for commit_id in _random_ids(dice, 700)
    ]


def events(dice: Random) -> list[dict]:
    return [
        {
            "event_id": dice.randint(0, 120),
            "ts": dice.choice(
                [None, at(), at(), _random_timestamp(dice), *EXTREME_TIMESTAMPS]
            ),
            "event_type": dice.choice(
                [None, "\U0001f9ed" * 32, "\U0001f9ed" * 33, *TYPES]
            ),
            "value": dice.choice([math.nan, math.inf, -math.inf, *VALUES]),
        }
        for _ in range(400)
    ]


def dead_letter_fixes(dice: Random, messages: list[dict]) -> list[dict]:
    rows = []
    for fix_id in _random_ids(dice, 1500):
        payload = dice.choice(
            [
                None,
                dice.choice(INVALID_PAYLOADS),
                _random_event_json(dice),
                _random_event_json(dice, is_clean=True),
            ]
        )
        rows.append(
            dice.choice(messages)
            | {
                "fix_id": fix_id,
                "submitted_at": at(dice.randint(0, 2)),
                "payload": payload,
            }
        )
    return rows


def _random_ids(dice: Random, count: int) -> list[int]:
    """Return unique IDs in random order: negative, small, and too large to represent exactly as doubles."""
    return [
        number + dice.choice([0, 0, 2**60])
        for number in dice.sample(range(-count, count), count)
    ]


def _random_timestamp(dice: Random) -> datetime:
    minutes = dice.choice(
        [
            dice.randrange(0, 330, 15),
            dice.randrange(0, 330),
            dice.randrange(-1800, 1800, 60),
        ]
    )
    return at(minutes, microseconds=dice.choice([0, 0, 0, 1, -1]))


def _random_event_id(dice: Random) -> str:
    return dice.choice(
        [
            "undefined",
            f"e{dice.randint(0, 700)}",
            f"E{dice.randint(0, 200)}{dice.choice(['', ' '])}",
        ]
    )


def _random_batch_id(dice: Random) -> int:
    return dice.choice([0, dice.randint(1, 12), dice.randint(1, 200)])


def _random_event_json(dice: Random, is_clean: bool = False) -> str:
    event = {
        "eventId": _random_event_id(dice),
        "tenantId": "acme",
        "type": dice.choice(TYPES),
        "value": dice.choice([1, 0.1, -7, 123456.789]),
        "occurredAt": f"{_random_timestamp(dice):%Y-%m-%dT%H:%M:%S.%f}Z",
    }
    fields = [
        f'"{key}": {json.dumps(value)}'
        for key, value in event.items()
        if is_clean or dice.random() < 0.9
    ]
    if not is_clean and dice.random() < 0.4:
        fields.insert(
            dice.choice([0, len(fields), len(fields)]),
            dice.choice(EDGE_CASE_JSON_FIELDS),
        )
    return "{" + ",".join(fields) + "}"
