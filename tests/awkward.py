"""Synthetic tables with many ties, nulls, duplicates and boundary values.

Values are sampled from short lists, so collisions that are rare in real data occur frequently.
The invalid JSON and malformed replies are deliberate.
"""

import json
import random
from datetime import date, timedelta

from starsift.vocabulary import LANGUAGES, PERIODS, TOPICS
from tests.builders import at

APPS = ["hot"] * 4 + ["b", "c", "empty"]
NAMES = [None, "empty", "Empty", "", "ana", "ana ", "budi", "café", "café"]
NAMES += [f"user {number}" for number in range(25)]
SCORES = [None, -1, 0, 1, 1, 2, 3, 3, 4, 5, 5, 9]
TEXTS = [
    None,
    "empty",
    "",
    " ",
    "Iklan terus",
    "iklan  TERUS ",
    'a "b"\n\\c %s',
    "😡",
    "lemot!",
]
VERSIONS = [
    None,
    "empty",
    "",
    "4.9",
    "4.10",
    "4.09",
    "4.9.0",
    "4.9-beta",
    "beta",
    "9" * 25,
]
STORED_TOPICS = [
    *TOPICS,
    *TOPICS,
    None,
    "empty",
    "",
    "others",
    "Network ",
    "[Topic: PACKAGE]",
]
TRANSLATIONS = [
    "[EN: ads]",
    "[EN: ads]\n",
    "[EN: ads]\n\n",
    "[EN: ]",
    "[EN: a [b]]",
    "",
    "E[N: x",
]
TRANSLATIONS += ['[EN: "two"\nlines ]', "[EN: Cannot be translated]", "empty"]
TOPIC_REPLIES = ["[Topic: Network, Package]", "[Topic: network]", "Others", "", "empty"]
LOCALES = [("id", "id")] * 6 + [("en", "id"), ("id", "us")]
INSTALLS = [None, "", "0+", "1.000+", "5,000+", "banyak", "1" * 19]

# Report range, week and month boundaries, plus times in New York's DST gap and overlap.
TIMES = [
    at(text)
    for text in (
        "2023-12-31 23:59:59",
        "2024-02-28 23:59:59.5",
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "2024-06-08 00:00:00",
        "2024-08-01 00:00:00",
        "2024-08-18 12:00:00",
        "2024-09-01 23:59:59",
        "2024-09-01 23:59:59.25",
        "2024-11-03 01:30:00",
    )
]
TIME_OFFSETS = [
    timedelta(seconds=n) for n in (0, 0, 0, 1, 3599.5, 3600, 7200, -86400, 86400)
]
FETCH_TIMES = [at("2024-08-30 17:00:00.75") + timedelta(hours=12 * n) for n in range(5)]
DATES = [
    None,
    None,
    date(2024, 2, 27),
    date(2024, 8, 1),
    date(2024, 8, 31),
    date(2030, 1, 1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder."""
    generator = _RandomDataGenerator(seed)
    return {
        "review_store": generator.store(),
        "review_feed": generator.with_repeats(
            [generator.sighting(n) for n in range(500)]
        ),
        "history_lines": [generator.line(n) for n in range(200)],
        "model_calls": generator.with_repeats([generator.call(n) for n in range(3000)]),
        "app_listings": [generator.listing(n) for n in range(60)],
        "tracked_apps": [{"app_id": app} for app in ("hot", "b", "empty", "unlisted")],
        "report_requests": [generator.request(n) for n in range(60)],
        "refresh_marker": [{"last_updated": "Tuesday, September 03 2024 at 09:15:42"}],
    }


class _RandomDataGenerator(random.Random):
    def time(self):
        return self.choice(TIMES) + self.choice(TIME_OFFSETS)

    def maybe(self, value):
        return value if self.random() < 0.85 else None

    def key(self, ids: int = 100) -> dict:
        return {"app_id": self.choice(APPS), "review_id": f"r{self.randrange(ids)}"}

    def locale(self) -> dict:
        return dict(zip(("lang", "country"), self.choice(LOCALES)))

    def review(self, ids: int = 100) -> dict:
        key = self.key(ids)
        default_name = random.Random(str(key)).choice(NAMES)
        return key | {
            "user_name": self.maybe(default_name) or self.choice(NAMES[:4]),
            "user_image": self.choice([None, "empty", "image"]),
            "content": self.choice(TEXTS),
            "score": self.choice(SCORES),
            "thumbs_up_count": self.choice([None, 0, 0, 7, 2**40]),
            "review_created_version": self.choice(VERSIONS),
            "reviewed_at": self.maybe(self.time()),
            "reply_content": self.choice([None, None, "empty", "", "maaf"]),
        }

    def written_time(self) -> str | None:
        edge_cases = [
            None,
            "empty",
            "NaT",
            "2024-02-30 10:00:00",
            "2024-3-1 1:02:03",
            "2024-03-01",
        ]
        return self.choice([f"{self.time():%Y-%m-%d %H:%M:%S}"] * 20 + edge_cases)

    def store(self) -> list[dict]:
        rows = [
            self.review(ids=60)
            | {
                "content_original": self.choice(TEXTS),
                "content_english": self.choice([None] * 4 + TRANSLATIONS),
                "replied_at": self.written_time(),
                "topic": self.choice(STORED_TOPICS),
            }
            for _ in range(400)
        ]
        rows.append({"app_id": "bare", "review_id": "r0"})
        return [
            row | {"storage_id": n - 5} for n, row in enumerate(self.with_repeats(rows))
        ]

    def sighting(self, number: int) -> dict:
        fetch_metadata = {"record_id": number, "fetched_at": self.choice(FETCH_TIMES)}
        return (
            self.review()
            | self.locale()
            | fetch_metadata
            | {"replied_at": self.maybe(self.time())}
        )

    def line(self, number: int) -> dict:
        row = self.review()
        document = {
            "reviewId": self.choice([row["review_id"]] * 12 + [None, 7]),
            "userName": self.choice([row["user_name"]] * 20 + [5, ["x"]]),
            "content": row["content"],
            "score": self.choice([row["score"]] * 20 + ["5", 5.0, True, 2**31]),
            "thumbsUpCount": self.choice([row["thumbs_up_count"]] * 20 + [2**63]),
            "at": self.written_time(),
            "extra": {"score": "ignored"},
        }
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        malformed = [
            None,
            " ",
            "null",
            text[:-1],
            f"{text} x",
            f"{text}]",
            f"[{text}]",
            text * 2,
        ]
        payload = self.choice(
            [text] * 30 + [f" {text}\n", text.replace('"', "'"), *malformed]
        )
        return {
            "line_id": number,
            "app_id": row["app_id"].replace("c", "new"),
            "payload": payload,
        }

    def call(self, number: int) -> dict:
        task = self.choice(["translate", "translate", "topic"])
        reply = self.choice(TRANSLATIONS if task == "translate" else TOPIC_REPLIES)
        usage = {
            "prompt_tokens": self.maybe(2**31 - 1),
            "completion_tokens": self.maybe(5),
        }
        return self.key() | {
            "call_id": number,
            "task": task,
            "called_at": self.choice(FETCH_TIMES + TIMES[3:4])
            + self.choice(TIME_OFFSETS),
            "latency_ms": self.maybe(self.randrange(900)),
            "reply": reply if self.random() < 0.45 else None,
            "token_usage": self.maybe(usage),
        }

    def listing(self, number: int) -> dict:
        return self.locale() | {
            "listing_id": number,
            "app_id": self.choice([*APPS, "untracked"]),
            "fetched_at": self.choice(TIMES),
            "title": self.maybe("Shared title"),
            "genre": self.choice([None, "Hiburan", "Hiburan", "hiburan"]),
            "installs": self.choice(INSTALLS),
            "score": self.maybe(self.uniform(1, 5)),
            "ratings": self.maybe(10**12),
            "contains_ads": self.maybe(self.random() < 0.5),
        }

    def request(self, number: int) -> dict:
        return {
            "request_id": number,
            "app_id": self.choice([*APPS, "unlisted"]),
            "requested_on": self.choice(DATES[2:5]),
            "report_period": self.choice(PERIODS),
            "start_date": self.choice(DATES),
            "end_date": self.choice(DATES),
            "report_language": self.choice(LANGUAGES),
            "row_limit": self.choice([None, None, -1, 0, 1, 3, 2**31 - 1]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows
