"""Small input tables covering edge cases. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import random_ratings, to_tsv_lines

NAN, INF = float("nan"), float("inf")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)

INVALID_RATINGS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (None, None, None),
    (1, 1, None),
    (1, 2, NAN),
    (2, 3, INF),
    (2, 4, -INF),
    (3, 5, 0.5),
    (3, 6, 45.0),
    (900, 901, 0.0),
    # Without validation, this user's mean is 5, so the rating above it has a scale factor of zero.
    (901, 1, 6.0),
    (901, 2, 4.0),
]

EDGE_CASE_RATING_LINES = [
    "",
    " \t ",
    "user\titem\trating",
    "1\t2",
    "1 2 3",
    "3.0\t1\t5",
    "1\t\t5",
    "1\t2\tNaN",
    "1\t2\t3,5",
    "1\t2\t5.01",
    "1\t2\t1e999",
    "1\u00a0\t2\t3",
    f"{LARGEST + 1}\t2\t3",
    f"{LARGEST}\t{SMALLEST}\t5.",
    " +007 \t\x0c2\t.4e1\x1a",
    '1\t2\t3\t"open quote\t\t',
]

PERSONAL_LINES = [
    "",
    "id,title,rating",
    "1,One,5",
    "1,One again,",
    "2,Two, 2.5 ",
    "3,Three,,,",
    "3,Drei",
    "4,,",
    "5,Five, The (1994),",
    '6,"Six, The",4',
    "7, ",
    "8,,4",
    "9,Nine,0",
    "10,Ten, ",
    "500,\U0001f3ac",
    "500,\uff5e",
    "-3, Négatif ,",
    *(f"{i},Movie {i}," for i in range(11, 25)),
]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)

    def add_timestamps(rows: list[tuple]) -> list[tuple]:
        boundary_times = [
            None,
            NEW_YEAR - TICK,
            NEW_YEAR - 92 * DAY,
            NEW_YEAR - 92 * DAY - TICK,
        ]
        random_times = [
            NEW_YEAR - timedelta(hours=rng.randrange(1, 9000)) for _ in range(12)
        ]
        before_epoch = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
        return [
            (*row, rng.choice([*boundary_times, *random_times, before_epoch]))
            for row in rows
        ]

    extremes = [(101, 3, 5.0), (101, 4, 5.0), (102, 3, 1.0), (LARGEST, SMALLEST, 4.5)]
    all_items_rated = [(103, item, 1.0 + item % 5) for item in range(34)]
    identical_users = [
        (user, item, 2.0 + item % 3)
        for user in (104, 105, 106)
        for item in range(5, 17)
    ]
    ratings = add_timestamps(
        random_ratings(1, 500, 40, 30)
        + extremes
        + all_items_rated
        + identical_users
        + INVALID_RATINGS
    )
    cold_start = [
        (700, 1, 3.0),
        (700, 800, 3.0),
        (1, 800, 4.0),
        (900, 1, 2.0),
        (101, 7, 4.0),
    ]
    test_ratings = add_timestamps(
        random_ratings(2, 200, 40, 30) + cold_start + INVALID_RATINGS
    )

    texts = to_tsv_lines(random_ratings(3, 150, 25, 20)) + EDGE_CASE_RATING_LINES * 2
    lines = [
        (n, n % 7, rng.choice(["train", "train", "test", "old =%/+ é", ""]), text)
        for n, text in enumerate(texts)
    ]
    lines.append((len(lines), 8, "train", "only a header"))
    line_counts = [sum(line[1] == file_id for line in lines) for file_id in range(9)]
    files = [
        (file_id, "same name", line_counts[file_id]) for file_id in (0, 1, 2, 3, 7, 8)
    ]
    files += [(4, "short", line_counts[4] + 1), (5, "uncounted", None), (9, "lost", 10)]

    lists = [
        (u, i, rng.choice([None, None, r])) for u, i, r in random_ratings(4, 120, 6, 40)
    ]
    lists += [
        (200, 1, None),
        (201, 1, 5.0),
        (201, 1, None),
        (201, 2, None),
        (202, 1, NAN),
    ]
    lists += [(7, 29, None), (7, 31, None), *((203, item, 3.0) for item in range(34))]

    titles = [None, "", " padded ", "Same", "Same", 'Amélie "quoted"']
    durations = [None, NAN, INF, 0.0, 10.0, 12.5, 1e9]
    methods = ["global", "global", "user", "baseline", "baseline", "Baseline", "item "]
    return {
        "ratings": ratings + ratings[:20],
        "test_ratings": test_ratings + test_ratings[:10],
        "rating_lines": lines,
        "rating_files": files,
        "personal_lines": list(enumerate(PERSONAL_LINES)),
        "personal_lists": lists,
        "movies": [
            (item, titles[item % len(titles)]) for item in range(34) if item != 9
        ],
        "rating_feed": make_edge_case_feed(),
        "timings": [
            (n % 12, rng.choice(methods), 1, rng.choice(durations)) for n in range(70)
        ],
    }


def make_edge_case_feed() -> list[tuple]:
    """Generate events with retractions, tied timestamps, delays around one day and redeliveries."""
    rng = random.Random(8)
    rows = (
        random_ratings(5, 240, 45, 36)
        + INVALID_RATINGS
        + [(204, item, 4.0) for item in range(34)]
    )
    event_ids = rng.sample(range(10_000), len(rows))
    events = []
    for event_id, (user, item, rating) in zip(event_ids, rows):
        action = (
            "rate" if user == 204 else rng.choice(["rate"] * 6 + ["retract", "Rate"])
        )
        rated_at = NEW_YEAR + rng.randrange(4) * DAY - rng.randrange(2) * TICK
        delay = rng.choice([TICK, TICK, TICK, DAY, DAY + TICK, 400 * DAY, -DAY])
        events.append(
            (event_id, user, item, action, rating, rated_at, rated_at + delay)
        )
    late_only_day_event = (LARGEST, 1, 1, "rate", 2.0, NEW_YEAR - 30 * DAY, NEW_YEAR)
    return [*events, late_only_day_event, *rng.sample(events, 40)]
