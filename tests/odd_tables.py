"""Small synthetic tables with nulls, ties, duplicates, near-duplicate keys and timestamps at day boundaries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from hourmill import schemas
from hourmill.schemas import TableSpec
from tests.support import make_joke_body, user, make_user_body, uuid

TEXTS = ["", " ", "a", "A", "a ", "é", "é", "it's", "x\ny\\", "😀"]
JOBS = [
    "load_users",
    "count_users",
    "fill_mart",
    "load_jokes",
    "Load_Users",
    "loop",
    "unlisted",
]
DAYS = [datetime(2026, 1, day) for day in range(16, 22)] + [
    datetime(2025, 11, 30),
    datetime(2026, 2, 22),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2),
    timedelta(hours=2.5),
    timedelta(days=1, microseconds=-1),
]
TIMESTAMPS = [day + time for day in DAYS for time in TIMES_OF_DAY]
KEYS = [uuid(number) for number in range(40)] + [
    uuid(1).upper(),
    " " + uuid(2),
    "",
    "it's",
]
VALUES_BY_TYPE = {
    schemas.TEXT: TEXTS,
    schemas.INT: [0, 1, -7, 2**31 - 1],
    schemas.TIME: TIMESTAMPS,
    schemas.DATE: [day.date() for day in DAYS],
    schemas.DEGREES: [
        Decimal(text) for text in ("0.000", "-0.001", "90.000", "1234.500")
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only keys, IDs and response and run timestamps can be relied on."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_random_row(spec: TableSpec, **overrides: object) -> dict:
        random_columns = (
            column for column in spec.schema if column.name not in overrides
        )
        return {
            column.name: choice([None, *VALUES_BY_TYPE[column.dataType]])
            for column in random_columns
        } | overrides

    def shuffle_with_duplicates(rows: list[dict], count: int) -> list[dict]:
        return rng.sample(rows + rng.choices(rows, k=count), len(rows) + count)

    def make_random_user() -> object:
        number = rng.randrange(1, 50, 2)
        edge_cases = [
            {},
            {"nat": "XY"},
            {"nat": 1},
            {"login__uuid": uuid(number).upper()},
            {"phone": 1.5},
        ]
        invalid_cases = [
            {"cell": None},
            {"name": "flat"},
            {"registered__age": "3.0"},
            {"email": True},
        ]
        return user(
            number, name__first=choice(TEXTS), **choice(3 * edge_cases + invalid_cases)
        )

    def make_responses(make_body) -> list[dict]:
        rows = [
            {
                "response_id": number,
                "request_id": rng.randrange(60),
                "try_number": choice([1, 1, 2, 3]),
                "logical_ts": choice(TIMESTAMPS),
                "fetched_ts": choice(TIMESTAMPS[::3]),
                "status_code": choice([200] * 8 + [None, 500]),
                "elapsed_ms": choice([None, 0, 5000, 5001]),
                "body": choice(
                    [make_body()] * 12 + [None, "", "[]", "{}", make_body()[:-1]]
                ),
            }
            for number in range(-20, 180)
        ]
        return shuffle_with_duplicates(rows, 40)

    registrations = [
        make_random_row(schemas.REGISTRATIONS, login_uuid=key)
        for key in rng.sample(KEYS, 34)
    ]
    registrations[0]["login_registration_ts"] = None
    batches = [
        choice(registrations[:4])
        | {
            "login_uuid": key,
            "batch_id": batch_id,
            "executed_ts": choice(TIMESTAMPS[27:31]),
        }
        for batch_id in range(-5, 55)
        for key in rng.sample([*KEYS[::2], None], choice([1, 2, 4]))
    ]
    runs = [
        make_random_row(
            schemas.JOB_RUNS,
            run_id=number,
            job_name=choice(JOBS),
            logical_ts=choice(TIMESTAMPS),
            try_number=choice([1, 2]),
            run_state=choice(["success", "success", "Success", "failed", None]),
        )
        for number in range(400)
    ]
    upstream_by_job = dict(
        zip(JOBS, ["fill_mart", "load_users", "count_users", "unlisted", None, "loop"])
    )
    schedules = [
        make_random_row(
            schemas.JOB_SCHEDULES,
            job_name=job,
            upstream_job=upstream,
            step_hours=step,
            catchup=step != 7,
        )
        for (job, upstream), step in zip(
            upstream_by_job.items(), [5, 7, 0, -1, None, 24]
        )
    ]
    raw_dates = [
        " 2026-01-20",
        "2026-01-21 ",
        "2026-1-19",
        "2026-02-30",
        "2026-06-01",
        "",
        None,
    ]
    return {
        "user_responses": make_responses(
            lambda: make_user_body(
                *(make_random_user() for _ in range(choice([1, 1, 3])))
            )
        ),
        "joke_responses": make_responses(
            lambda: make_joke_body(
                choice([*range(12), "3", "x", None]), choice(TEXTS[:3])
            )
        ),
        "users_registration": registrations,
        "user_batches": shuffle_with_duplicates(batches, 5)
        + [batches[0] | {"email": "conflicting"}],
        "users_mart": [
            make_random_row(schemas.USERS_MART, login_uuid=key)
            for key in rng.sample(KEYS, 25)
        ],
        "users_count": [
            make_random_row(schemas.USERS_COUNT, registration_date=day.date())
            for day in DAYS[::2]
        ],
        "jokes_every_day": [
            make_random_row(schemas.JOKES, id=number) for number in range(-3, 8)
        ],
        "job_schedules": schedules,
        "job_runs": runs,
        "reload_requests": [
            {"reload_id": number, "requested_ts": DAYS[0], "reload_date": raw_date}
            for number, raw_date in enumerate(raw_dates)
        ],
    }
