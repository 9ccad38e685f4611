"""Generators for a small synthetic dataset covering the edge cases the table schemas allow.

Includes timestamp ties, events on window boundaries, reused round IDs, oversized rounds, table and
player skew, rounding ties, duplicate rows, nulls, unusual IDs and deliberately corrupted messages.
"""

import random
from pitlens.functions.time import from_epoch_micros
from pitlens.rules import ANOMALY_TYPES, PLAYER_ROLES
from tests.support import plain_avro
from tests.support.rows import alert, at, make_bet, make_outcome, player, make_seat

TABLES = ["TABLE_000001"] * 8 + ["t", "T ", "", "ü", "unlisted"]
# The last two sort differently as UTF-8 and as UTF-16.
PLAYERS = ["P0"] * 5 + [
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "p1",
    " P1",
    "",
    "HOUSE",
    "ｚ",
    "😀",
]
CROWD_PLAYERS = [f"C{number:02d}" for number in range(45)]
AMOUNTS = [25.1, 25.1, 12.5, 13.5, 1.005, 2.675, 50.0, 100.0, 200.8, 500.0]
COUNTS = [-0.0, -0.04, 0.0, 0.05, 0.25, 0.35, 0.5, 0.95, 1.0, 1.5, 2.5, -2.5, 9.995]
RESULTS = ["win", "loss", "push", "blackjack", "bust", "surrender", "Win", "straße"]
RAMPS = [
    '{"1": 1, "3": 8}',
    '{"-1": "0.5", "2": 4, "02": 2e0}',
    '{"0": 2, "0": 4}',
    "{}",
    '{"1": "1e3"}',
    '{"1": true}',
    '{"2147483648": 1}',
    '{"high": 1}',
    "[1]",
    "null",
    None,
]


class _RandomDataGenerator(random.Random):
    def moment(self) -> float:
        """Return a random time offset on or near a minute boundary in one of two busy periods."""
        base_offset = self.choice([-7200, -3600, 0, 0, 0])
        return (
            base_offset
            + self.randrange(-10, 61) * 60
            + self.choice([0, 0, 0, 1e-6, -1e-6, 0.5])
        )

    def maybe(self, *options):
        return None if self.random() < 0.05 else self.choice(options)

    def place(self, seconds: float) -> dict:
        round_no = int(seconds // 120) if self.random() < 0.95 else self.randrange(30)
        delay = self.choice([0, 0, 0, 0, 5, 60, 300, 2400, -1])
        return {
            "event_id": f"{self.getrandbits(64):016x}",
            "table_id": self.choice(TABLES),
            "round_id": f"r{round_no}",
            "arrived_at": from_epoch_micros(at(round(seconds) + delay)),
        }

    def events(self, size: int, generate_event) -> list[dict]:
        event_times = [self.moment() for _ in range(size)]
        rows = [
            generate_event(self, seconds) | self.place(seconds)
            for seconds in event_times
        ]
        rows += self.choices(rows, k=size // 20) + rows[:1] * (size // 20)
        self.shuffle(rows)
        return rows


def _generate_bet(rng: _RandomDataGenerator, seconds: float) -> dict:
    player_id = rng.choice(PLAYERS)
    true_count = rng.choice(COUNTS)
    amount_by_player = {
        "P1": 25.1,
        "P2": 80 + 30 * true_count + rng.random(),
        "ｚ": 90 + 20 * true_count + 60 * rng.random(),
        "P3": rng.choice([0.0, -5.0, 25.0, 25.0]),
    }
    amount = amount_by_player.get(
        player_id, 2e6 if rng.random() < 0.01 else rng.choice(AMOUNTS)
    )
    return make_bet(
        player_id,
        seconds,
        amount,
        true_count,
        bankroll_after=rng.choice(
            [-0.4, 20.0, 500.0, 999.995, 2000.0, 2000.5, 2e10, 5000.125]
        ),
        cards_remaining=rng.choice([312, 104, 200]),
        is_shuffle=rng.random() < 0.1,
    )


def _generate_outcome(rng: _RandomDataGenerator, seconds: float) -> dict:
    return make_outcome(
        rng.choice(PLAYERS),
        seconds,
        rng.choice([1, -1]) * rng.choice([0.0, 0.004, *AMOUNTS]),
        rng.choice(RESULTS),
        player_hand_value=rng.maybe(0, 17, 21),
        dealer_upcard_value=rng.maybe(0, 18, 22),
        bankroll_after=rng.choice([499.99, 500.0, 2000.0, 2000.005]),
    )


def _generate_seat(rng: _RandomDataGenerator, seconds: float) -> dict:
    return make_seat(
        rng.choice(PLAYERS + CROWD_PLAYERS[:10]),
        seconds,
        rng.choice([*COUNTS, 12345.0]),
    )


def _generate_crowded_rounds(rng: _RandomDataGenerator) -> list[dict]:
    round_sizes = [40] * 11 + [36, 44, 5, 5, 5]
    return [
        make_bet(
            player_id,
            100 + round_no,
            rng.choice(AMOUNTS),
            table_id="crowded",
            event_id=f"{player_id}/{round_no}",
        )
        for round_no, size in enumerate(round_sizes)
        for player_id in rng.sample(CROWD_PLAYERS, size)
    ]


def _alerts(rng: _RandomDataGenerator) -> list[dict]:
    boundaries = [3600, 3600 + 1e-6, -23 * 3600, -23 * 3600 - 1e-6, -3600]
    player_ids = PLAYERS * 3 + CROWD_PLAYERS[:20] + ["absent"]
    anomaly_types = [*ANOMALY_TYPES, "OTHER"]
    times = boundaries + [rng.moment() for _ in range(300)]
    keys = dict.fromkeys(
        (rng.choice(player_ids), seconds, rng.choice(anomaly_types))
        for seconds in times
    )
    return [
        alert(
            *key,
            anomaly_confidence=rng.choice(["0.00", "0.80", "0.81", "1.00"]),
            bet_spread=rng.maybe("99.00"),
            count_corr=rng.maybe("0.9999"),
            wonging_score=rng.maybe("50.00"),
            team_correlation=rng.maybe("0.10"),
            created_at=rng.maybe(from_epoch_micros(at(-9000))),
        )
        for key in keys
    ]


def _generate_players(rng: _RandomDataGenerator) -> list[dict]:
    player_ids = sorted(set(PLAYERS) - {"P5"}) + CROWD_PLAYERS[:30]
    return [
        player(
            player_id,
            rng.choice([*PLAYER_ROLES, "casual", "Casual"]),
            player_name=rng.maybe("", " Ann ", 'tab\tline\nreturn\r"\\', "Ж"),
            team_id=rng.choice([None, "CREW1", "CREW2", ""]),
            team_name=rng.choice([None, "Reds", "Blues"]),
            initial_bankroll=rng.choice(["1000"] * 9 + ["0"]),
            bet_spread=rng.choice(RAMPS if player_id in CROWD_PLAYERS else RAMPS[:4]),
            skill=rng.maybe("0.5"),
            exit_tc=rng.maybe("-0.25"),
            max_session_loss_pct=rng.maybe("0.5"),
        )
        for player_id in player_ids
    ]


def _generate_roster_lines(rng: _RandomDataGenerator) -> list[dict]:
    numeric_edge_cases = [
        "\\N",
        "",
        "9.994",
        "9.995",
        "-0.005",
        "007",
        "1e2",
        "+1",
        " 1",
        "1.",
        ".5",
        "٣",
        "1\n",
    ]
    numeric_edge_cases += ["9" * 45, "0." + "4" * 45, "2147483648", "1.0"]
    json_edge_cases = [
        '{"a": 1} x',
        "{'a': 1}",
        "[1,]",
        "1,2",
        "NaN",
        "01",
        "",
        '"text"',
        '{"a":1,"a":2}',
        " 1 ",
    ]
    lines = []
    for line_id in rng.sample(range(1000), 400):
        target_table = rng.choice(["players"] * 5 + ["gaming_tables"] * 3 + ["Players"])
        key = rng.choice(
            ["\\N", "", "same", "same", f"K{line_id}", f"K{line_id}", f"K{line_id} "]
        )
        if target_table == "gaming_tables":
            fields = [key, "25", "500.5", "6", "0.655"]
        else:
            role = rng.choice(["casual", "😀" * 20, "x" * 21] + ["spotter"] * 6)
            ramp = "{}"
            ramp = rng.choice(json_edge_cases) if rng.random() < 0.3 else ramp
            fields = [
                key,
                role,
                "\\N",
                "1",
                "2",
                '"Q\\t"',
                "",
                "1",
                "0",
                "0",
                ramp,
                "1",
                "1",
                "0",
                "1",
            ]
        if rng.random() < 0.5:
            fields[rng.randrange(1, len(fields))] = rng.choice(numeric_edge_cases)
        text = "\t".join(fields)
        text = rng.choice([text] * 12 + [text + "\t", text.rpartition("\t")[0], ""])
        lines.append(
            {"line_id": line_id, "target_table": target_table, "line_text": text}
        )
    return lines


def _generate_messages(rng: _RandomDataGenerator, events: list[dict]) -> list[dict]:
    messages = []
    for index, event in enumerate(events):
        use_new_schema = event["event_type"] == "bet" and rng.random() < 0.3
        try:
            frame = plain_avro.encode_frame(
                event | {"note": rng.maybe("ñ")}, 2**32 - 1 if use_new_schema else None
            )
        except (KeyError, ValueError):
            continue
        corrupted_frames = [
            None,
            b"",
            b"\1" + frame[1:],
            frame[: rng.randrange(1, 6)],
            frame[: rng.randrange(len(frame))],
            b"\0\0\0\0\x63" + frame[5:],
            frame[:7] + b"\xff" + frame[8:],
            frame + rng.randbytes(50),
        ]
        frame = rng.choice(corrupted_frames) if rng.random() < 0.1 else frame
        topic = plain_avro.TOPICS.get(event["event_type"], "blackjack")
        arrival_seconds = -9000 + index % 2000 * 3 + rng.choice([0, 0, 40])
        messages.append(
            plain_avro.make_message(frame, index * 37, topic, arrival_seconds)
        )
    return messages + rng.choices(messages, k=100)
