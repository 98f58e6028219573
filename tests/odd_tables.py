"""Generate small tables dense in edge cases. All names and malformed payloads are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values occur
frequently. The fact tables are skewed: player 1 accounts for about a third of the rows.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.helpers import add_parquet_file, create_arrow_table

USERNAMES = [
    "ann",
    "Ann",
    " ann",
    "bob",
    "BOB",
    "Éloi",
    "éloi",
    "Женя",
    "",
    "z,z",
    "😀",
    "ｚ",
]
NAMES = [
    "",
    " ",
    "NULL",
    "\\N",
    "NA",
    'a "b"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "x\\",
    "\t",
]
NAMES.append("é" * 9000)
TITLES = ["GM", "IM", "gm", "IM ", "FM", "WGM", "", None]
RESULTS = ["win", "win", "win", "resigned", "agreed", "fifty_move", "Win", "", None]
BUCKETS = ["win", "win", "win", "win", "loss", "loss", "draw", "Win", "", None]
RATINGS = [-5, 99, 100, 1499, 1500, 1500, 1501, 1600, 2000, 3600, 3601, None]
CONTROLS = [
    ("bullet", "chess"),
    ("blitz", "chess"),
    ("blitz", "chess960"),
    ("daily", "chess"),
]
MONTHS = [date(2024, month, 1) for month in (1, 2, 3, 7, 12)] + [
    date(2025, 2, 1),
    date(2025, 8, 1),
]

# Timestamps near a leap day, both DST transitions, the end of the run date, and the far future.
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 11, 3, 0, 45),
    datetime(2025, 6, 30, 23, 0, 0, 1),
    datetime(2038, 1, 19, 3, 14, 7),
]
FETCH_TIMES = [
    datetime(2025, 3, 9, 2, 30) + timedelta(hours=7 * n, microseconds=n)
    for n in range(8)
]


class EdgeCaseTableGenerator:
    """Generate each table as a list of records, enforcing only the constraints of real extracts."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def write(self, data_dir: Path, table_names: Sequence[str]) -> None:
        """Write each table as two Parquet files with rows in random order."""
        for name in table_names:
            records = getattr(self, name)()
            self.random.shuffle(records)
            add_parquet_file(data_dir, name, create_arrow_table(name, records[::2]))
            add_parquet_file(data_dir, name, create_arrow_table(name, records[1::2]))

    def or_null(self, values: Sequence):
        return None if self.random.random() < 0.1 else self.pick(values)

    def with_repeats(self, records: list) -> list:
        return records + self.random.choices(records, k=len(records) // 5)

    def moment(self) -> datetime | None:
        offset = timedelta(
            minutes=30 * self.random.randrange(6), seconds=self.pick([0, 0, 1])
        )
        return self.or_null([timestamp + offset for timestamp in TIMESTAMPS])

    def player_key(self) -> int | None:
        return 1 if self.random.random() < 0.33 else self.or_null(range(-1, 26))

    def profile(self) -> dict:
        return {
            "username": self.or_null(USERNAMES),
            "name": self.or_null(NAMES),
            "title": self.pick(TITLES),
            "country_code": self.or_null(["NO", "NA"]),
            "followers": self.or_null([0, 1, 2, 50_000]),
            "status": self.or_null(["basic"]),
            "league": self.or_null(["Pebble"]),
            "is_streamer": self.or_null([True, False]),
        }

    def dim_players(self) -> list[dict]:
        dates = [
            date(2025, 6, 30) - timedelta(n)
            for n in (-31, -1, 0, 7, 8, 30, 31, 90, 91, 487)
        ]
        return [
            self.profile()
            | {
                "player_key": key,
                "joined_date": self.or_null(dates),
                "joined_month": self.or_null(MONTHS),
                "last_online_date": self.or_null(dates),
                "n_active_months": self.or_null([0, 1, 1, 1, 40]),
            }
            for key in [*range(23), 2**63 - 1]
        ]

    def dim_time_class(self) -> list[dict]:
        return [
            {
                "time_class_key": 3 * n,
                "time_class": time_class,
                "rules": rules,
                "speed_rank": 1,
            }
            for n, (time_class, rules) in enumerate(CONTROLS)
        ]

    def dim_date(self) -> list[dict]:
        return [
            {
                "date": day,
                "year": day.year,
                "quarter": (day.month + 2) // 3,
                "month": day.month,
                "month_name": f"{day:%B}",
                "day": day.day,
                "day_of_week": day.isoweekday(),
                "day_name": f"{day:%A}",
                "is_weekend": day.isoweekday() > 5,
                "month_start_date": day.replace(day=1),
            }
            for day in (date(2024, 2, 1) + timedelta(n) for n in range(80))
        ]

    def fact_games(self) -> list[dict]:
        def generate_game() -> dict:
            player_rating = self.pick(RATINGS)
            opponent_rating = self.pick(RATINGS)
            timestamp = self.moment()
            return {
                "game_key": self.random.randrange(700),
                "player_key": self.player_key(),
                "game_date": timestamp and timestamp.date(),
                "game_end_time": self.moment(),
                "time_class_key": self.or_null([0, 0, 3, 3, 6, 7]),
                "rated": self.or_null([True, True, False]),
                "player_color": self.or_null(["white", "black"]),
                "player_rating": player_rating,
                "player_result": self.pick(RESULTS),
                "opponent_rating": opponent_rating,
                "result_bucket": self.pick(BUCKETS),
                "rating_diff": self.or_null(
                    [(player_rating or 0) - (opponent_rating or 0)] * 9 + [1]
                ),
            }

        return self.with_repeats([generate_game() for _ in range(500)])

    def fact_player_monthly_activity(self) -> list[dict]:
        records = [
            {
                "player_key": self.player_key(),
                "activity_month": self.or_null(MONTHS),
                "cohort_month": self.or_null(MONTHS[:2] * 20 + MONTHS),
                "months_since_join": self.or_null(
                    [-1, 0, 0, 1, 3, 4, 6, 7, 11, 12, 64]
                ),
                "is_active": self.or_null([True, False]),
            }
            for _ in range(150)
        ]
        return self.with_repeats(records) + [{}]

    def processed_players(self) -> list[dict]:
        records = [
            self.profile()
            | {
                "player_id": player_id,
                "title": self.pick(["GM", "GM", None]),
                "joined_at": self.moment(),
                "last_online_at": self.or_null(
                    [*TIMESTAMPS, datetime(2025, 9, 29, 0, 0)]
                ),
                "fetched_at": fetched_at,
            }
            for player_id in range(15, 30)
            for fetched_at in self.random.sample(FETCH_TIMES, self.pick([1, 2, 7]))
        ]
        return self.with_repeats(records)

    def processed_games(self) -> list[dict]:
        records = [
            {
                "game_id": game_id,
                "player_color": color,
                "username": self.pick([*USERNAMES, "stranger"]),
                "opponent_username": self.or_null(USERNAMES),
                "end_time": self.moment(),
                "time_class": self.or_null(
                    ["bullet", "blitz", "Blitz", "classical", ""]
                ),
                "rules": self.or_null(["chess", "chess960"]),
                "rated": self.or_null([True, False]),
                "player_rating": self.pick(RATINGS),
                "opponent_rating": self.pick(RATINGS),
                "player_result": self.pick(RESULTS),
                "fetched_at": fetched_at,
            }
            for game_id in [*range(300, 400), 2**62 - 1]
            for color in ("white", "black")
            for fetched_at in self.random.sample(FETCH_TIMES, self.pick([0, 1, 1, 3]))
        ]
        return self.with_repeats(records)

    def processed_months(self) -> list[dict]:
        return [
            {
                "username": self.pick([*USERNAMES, "stranger"]),
                "activity_month": self.pick(MONTHS),
                "fetched_at": self.pick(FETCH_TIMES),
            }
            for _ in range(60)
        ]

    def titled_players(self) -> list[dict]:
        return [
            {
                "username": self.or_null([*USERNAMES, "Unpulled"]),
                "title": self.pick(["GM", "IM", "fm"]),
                "fetched_at": self.pick(FETCH_TIMES[:2]),
            }
            for _ in range(60)
        ]

    def documents(self, payloads: list[dict]) -> list[dict]:
        def generate_body(payload: dict) -> str | None:
            fields = [field for field in payload.items() if self.random.random() > 0.03]
            self.random.shuffle(fields)
            text = json.dumps(
                dict(fields, extra={"unknown": [1, "}"]}),
                indent=self.pick([None, 1]),
                ensure_ascii=self.pick([True, False]),
            )
            truncated = text[: self.random.randrange(1, len(text))]
            malformed = [
                None,
                "",
                " \t\r\n",
                "<html>",
                "[]",
                "null",
                f"[{text}]",
                f"{text}x",
                truncated,
            ]
            return text if self.random.random() < 0.7 else self.pick(malformed)

        return [
            {
                "doc_id": doc_id,
                "fetched_at": self.pick(FETCH_TIMES[:3]),
                "body": generate_body(payload),
            }
            for doc_id, payload in enumerate(payloads)
        ]

    def epoch(self) -> int | None:
        return self.or_null([1709251199, 1710037800, 1730597400, 1769904000])

    def raw_profiles(self) -> list[dict]:
        def generate_payload() -> dict:
            timestamps = {
                "joined": self.or_null([0, 1709251199]),
                "last_online": self.epoch(),
            }
            return self.profile() | timestamps | {"player_id": self.or_null(range(12))}

        return self.documents([generate_payload() for _ in range(40)])

    def raw_archives(self) -> list[dict]:
        def generate_side() -> dict | None:
            player = {
                "username": self.or_null(USERNAMES[:7]),
                "rating": self.pick(RATINGS),
            }
            return self.or_null([player | {"result": self.pick(RESULTS)}])

        def generate_game() -> dict | None:
            time_class, rules = self.pick(CONTROLS)
            fields = {"game_id": self.or_null(range(1, 25)), "end_time": self.epoch()}
            fields |= {"time_class": time_class, "rules": rules, "rated": True}
            return self.or_null(
                [fields | {"white": generate_side(), "black": generate_side()}]
            )

        def generate_payload() -> dict:
            return {
                "username": self.or_null(USERNAMES[:9]),
                "year": self.pick([1969, 1970, 9999, 10_000] + [2025] * 12),
                "month": self.pick([0, 13] + [1, 12] * 6),
                "games": self.or_null(
                    [[generate_game() for _ in range(self.pick([0, 5, 25]))]]
                ),
            }

        return self.documents([generate_payload() for _ in range(80)])
