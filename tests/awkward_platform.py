"""Small synthetic platform dataset covering ties, boundary values, missing values and malformed text.

Timestamps use coarse intervals, so events tie and fall exactly on window boundaries. Feeds are skewed,
with a third of the rows on one account, and events arrive out of order.
"""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import pairwise, permutations
from random import Random

from botsieve.sources.schemas import PROFILE_FIELDS, RAW_ACCOUNTS_SCHEMA
from tests.support import timestamp_at

USERS = [
    "U9999",
    "U10000",
    "u9999",
    " U9999",
    "",
    "Ü1",
    'U"7,',
    *(f"U{number:04}" for number in range(60)),
]
GATEWAY_IP = "198.51.100.7"
IP_ADDRESSES = [
    *(
        None,
        "",
        " ",
        "unknown",
        "10.0.0.1",
        " 10.0.0.1 ",
        "10.0.0.2",
        "10.0.1.1",
        "10.00.0.1",
        "10.0.0.256",
    ),
    *(
        "10.0.0.3\n",
        "0.0.0.0",
        "2001:DB8::1",
        "2001:db8::1",
        '192.0.2.1, "proxy"',
        "a\r\nb",
        "back\\slash",
    ),
]
POST_BODIES = [
    *(
        None,
        "",
        " \t\n",
        "Win big",
        " win\t\tBIG\r\n",
        "win big",
        "CAFÉ",
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "see HTTPS://Win.Example. or http://win.example:80/a@b",
        "https://bank.example@évil.example/ https://",
    ),
    *("x" * 9000 + " http://a.example", "x" * 9000 + " http://b.example"),
]
METRIC_VALUES = {
    "account_age_days": [None, -1, 0, 6, 7, 29, 30, 59, 60, 89, 90, 364, 365, 4000],
    "posts_per_day": [
        None,
        math.nan,
        0.0,
        0.25,
        20.0,
        20.1,
        100.0,
        100.1,
        500.0,
        777.7,
        math.inf,
    ],
    "logins_per_day": [None, math.nan, 0.5, 10.0, 10.1, 33.3, 100.5],
    "ip_address": IP_ADDRESSES + [GATEWAY_IP] * 8,
    "location_changes": [None, 0, 5, 6, 61],
    "failed_logins": [None, math.nan, -0.5, 0.0, 5.0, 5.9, 6.0, 250.0],
    "followers": [None, -1, 0, 1, 99, 100, 2499, 5_000_000],
    "following": [None, -1, 0, 31, 999, 24_999, 60_000],
    "reports": [None, 0, 2, 3, 51],
    "profile_completeness": [None, math.nan, -1.0, 0.39, 0.4, 0.75, 85.0],
    "is_bot_label": [None, 0, 0, 1, 1, 2],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every platform table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    posts = _generate_posts(rng)
    return {
        "raw_users": _generate_snapshot(rng),
        "user_updates": _generate_updates(rng),
        "user_profiles": _generate_profiles(rng),
        "login_events": _generate_logins(rng),
        "post_events": posts,
        "abuse_reports": _generate_reports(rng, posts),
        "follow_edges": _generate_follows(rng),
        "review_verdicts": _generate_verdicts(rng),
        "places": _generate_places(),
        "signal_rules": _generate_rules(),
        "user_csv_lines": _generate_csv_lines(rng),
    }


class _RandomDataGenerator(Random):
    def user(self, pool_size: int = len(USERS)) -> str:
        return USERS[0] if self.random() < 1 / 3 else self.choice(USERS[:pool_size])

    def measures(self) -> dict:
        return {name: self.choice(values) for name, values in METRIC_VALUES.items()}

    def jitter(self) -> timedelta:
        return timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))

    def as_feed(self, rows: list[dict], id_column: str, time_column: str) -> list[dict]:
        self.shuffle(rows)
        for event_id, row in enumerate(rows):
            delay = (
                timedelta(hours=self.choice([0, 0, 1, 30, 72, 72, 72, 140, 900, -2]))
                + self.jitter()
            )
            row |= {id_column: event_id, "received_at": row[time_column] + delay}
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20


def _generate_snapshot(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {"user_id": user, **rng.measures()}
        for user in [*USERS[:-8], *(rng.user(40) for _ in range(90))]
    ]
    rows += [
        {**rows[20], "posts_per_day": missing_rate, "ip_address": missing_ip}
        for missing_rate in (None, math.nan)
        for missing_ip in (None, "")
    ]
    return rows + rows[:10] + rows[:1] * 40


def _generate_updates(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "user_id": rng.user(),
            "measured_at": timestamp_at(days=3.5 * rng.randrange(-1, 9)),
        }
        | (
            {"is_deleted": True}
            if rng.random() < 0.2
            else {"is_deleted": False, **rng.measures()}
        )
        for _ in range(120)
    ]
    return rng.as_feed(rows, "update_id", "measured_at")


def _generate_profiles(rng: _RandomDataGenerator) -> list[dict]:
    timestamps = [
        None,
        *(timestamp_at(days=day) for day in (-4000, -29, -28, -1, -1e-9, 0, 0, 35)),
    ]
    return [
        {
            "user_id": user,
            "created_at": (
                timestamp_at() if user in USERS[:2] else rng.choice(timestamps)
            ),
            "signup_ip": rng.choice([None, "", "10.0.0.1", GATEWAY_IP, GATEWAY_IP]),
            **{
                field: rng.choice([None, "", " \t\r\n", "x", "\N{NO-BREAK SPACE}"])
                for field in PROFILE_FIELDS
            },
        }
        for user in USERS
    ]


def _generate_logins(rng: _RandomDataGenerator) -> list[dict]:
    days = [-40, 0, 0, 0, 5, 7, 14, 28, 30, 34, 35, 36]
    rows = [
        {
            "user_id": None if rng.random() < 0.05 else rng.user(12),
            "attempted_at": timestamp_at(
                days=rng.choice(days), hours=rng.choice([0, 0, 0, 1, 23])
            )
            + rng.jitter(),
            "succeeded": rng.choice([True, True, True, False, False, False, None]),
            "ip_address": rng.choice(IP_ADDRESSES[:6] + [GATEWAY_IP] * 6),
            "place_id": rng.choice([None, 1, 1, 2, 3, 4, 5, 6, 99]),
        }
        for _ in range(900)
    ]
    rows += [
        {
            "user_id": user,
            "attempted_at": timestamp_at(),
            "succeeded": False,
            "ip_address": " ",
        }
        for user in USERS[:20]
    ]
    takeover_login = {
        "attempted_at": timestamp_at(hours=1),
        "succeeded": True,
        "ip_address": " ",
        "device_id": 100,
    }
    rows += [{"user_id": user, **takeover_login} for user in USERS[:14:4]]
    device_chain = [
        (user, index + offset)
        for index, user in enumerate(USERS[20:45])
        for offset in (0, 1)
    ]
    shared_devices = [(user, 100) for user in USERS[:15]] + [
        (user, 200) for user in USERS[50:52]
    ]
    for succeeded, user_devices in (
        (True, device_chain + shared_devices),
        (False, [(USERS[20], 100)]),
    ):
        rows += [
            {
                "user_id": u,
                "device_id": d,
                "attempted_at": timestamp_at(days=2),
                "succeeded": succeeded,
            }
            for u, d in user_devices
        ]
    return rng.as_feed(rows, "login_id", "attempted_at")


def _generate_posts(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "user_id": rng.user(5),
            "posted_at": timestamp_at(
                days=rng.choice([0, 0, 0, 30, 35]), minutes=10 * rng.randrange(-3, 14)
            )
            + rng.jitter(),
            "body": rng.choice(POST_BODIES),
        }
        for _ in range(700)
    ]
    return rng.as_feed(rows, "post_id", "posted_at")


def _generate_reports(rng: _RandomDataGenerator, posts: list[dict]) -> list[dict]:
    rows = [
        {
            "user_id": rng.user(),
            "reporter_id": rng.choice([None, rng.user(), rng.user()]),
            "post_id": rng.choice([None, -5, post["post_id"], post["post_id"]]),
            "reported_at": post["posted_at"]
            + timedelta(hours=rng.choice([0, 3, 24]))
            + rng.jitter(),
            "reason": rng.choice([None, "spam", " Scam "]),
        }
        for post in rng.choices(posts, k=120) + posts[1:2] * 60
    ]
    return rng.as_feed(rows, "report_id", "reported_at")


def _generate_follows(rng: _RandomDataGenerator) -> list[dict]:
    edges = [
        *permutations(USERS[30:43], 2),
        *((user, USERS[0]) for user in USERS),
        *((USERS[0], user) for user in USERS[:45]),
        *((buyer, seller) for buyer in USERS[10:16] for seller in USERS[45:57]),
        *((rng.choice(USERS[:30]), rng.choice(USERS[:18])) for _ in range(300)),
        *pairwise(USERS[57:]),
        *pairwise(reversed(USERS[57:])),
    ]
    timestamps = [None, timestamp_at(days=-300), timestamp_at(days=35)]
    return [
        {"follower_id": a, "followee_id": b, "followed_at": rng.choice(timestamps)}
        for a, b in edges
    ]


def _generate_verdicts(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "verdict_id": verdict_id,
            "user_id": rng.user(),
            "decided_at": timestamp_at(days=3.5 * rng.randrange(-2, 9)),
            "reviewer": [None, "desk", "Desk", "snapshot"][verdict_id % 4],
            "verdict": rng.choice(
                [None, "", "bot", " BOT ", "Human", "unsure", "bot\t"]
            ),
        }
        for verdict_id in range(70)
    ]


def _generate_places() -> list[dict]:
    coordinates = [
        (0.0, 179.5),
        (0.0, -179.5),
        (48.0, 2.0),
        (None, 3.0),
        (math.nan, 1.0),
        (-90.0, math.inf),
    ]
    return [
        {"place_id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coordinates, start=1)
    ]


def _generate_rules() -> list[dict]:
    high_post_rate = ("posts_per_day", ">", 20.0)
    invalid_conditions = [
        None,
        [],
        [None],
        [("Reports", ">", 1.0)],
        [("reports", ">", math.nan)],
        [("reports", ">", None)],
    ]
    rules = [
        ("it's ${a} \\set", 11, [high_post_rate]),
        ("it's ${a} \\set", 9, [("ff_ratio", "<=", 0.1), ("reports", ">=", 3.0)]),
        ("tied", 499, [high_post_rate]),
        ("tied", 1501, [("followers", "<", math.inf), ("following", "<", 31.0)]),
        ("tied", 0, [high_post_rate]),
        ("tied", None, [high_post_rate]),
        ("tied", 5, [high_post_rate, ("reports", "=", 3.0)]),
        ("heavy", 2**31 - 1, [high_post_rate]),
        ("heavy", 2**31 - 1, [("reports", ">", 0.0)]),
        *(("void", 5, conditions) for conditions in invalid_conditions),
    ]
    return [
        {
            "rule_id": rule_id,
            "rule_set": name,
            "signal_name": "same",
            "weight": weight,
            "conditions": conditions,
        }
        for rule_id, (name, weight, conditions) in enumerate(rules)
    ]


def _generate_csv_lines(rng: _RandomDataGenerator) -> list[dict]:
    columns = list(RAW_ACCOUNTS_SCHEMA)
    headers = {
        "plain.csv": columns,
        "reversed & quoted.csv": [f'"{name}"' for name in reversed(columns)],
        "unlabelled.csv": [*columns[:-1], "remark", "remark"],
        "short.csv": columns[1:],
        "repeats.csv": [*columns, "is_bot_label"],
        "open quote.csv": [*columns, '"remark'],
        "blank header.csv": [""],
    }
    edge_case_fields = [
        "",
        '""',
        "NaN",
        "nan",
        '"2.0"',
        "-0",
        "1.00",
        "01",
        "2.",
        ".5",
        "1e3",
        " 1",
        "+1",
        "2",
        "many",
    ]
    edge_case_fields += [
        '"a,b"',
        '"say ""hi"""',
        '""""',
        'a"b',
        '"open',
        '"a"b',
        "1,1",
        '"' + 'x,""' * 5000 + '"',
    ]
    edge_case_fields += ["\N{ARABIC-INDIC DIGIT THREE}"]

    def generate_record(num_fields: int) -> str:
        fields = [rng.choice(["0", "1"]) for _ in range(num_fields)]
        fields[rng.randrange(num_fields)] = rng.choice(edge_case_fields)
        return ",".join(fields)

    lines = []
    for name, header in headers.items():
        body = [
            generate_record(len(header))
            for _ in range(400 if name == "plain.csv" else 60)
        ]
        texts = [",".join(header), "", " ", ",".join(header), *body]
        lines += [
            {"file_name": name, "line_no": 3 + 2 * n, "line_text": text}
            for n, text in enumerate(texts)
        ]
    rng.shuffle(lines)
    return lines
