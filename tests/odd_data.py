"""Small synthetic tables with nulls, duplicates, ties, misaligned timestamps, malformed codes and corrupt messages."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    ABSENT,
    archive_row,
    session_time,
    make_message,
    messages,
    payload,
    slot_end,
    format_timestamp,
)

MISSING_TIMESTAMP = datetime.fromtimestamp(-0.001, UTC)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    log = make_edge_case_log(seed)
    archive = _make_edge_case_archive(rng)
    dates = [session_time(days=days).date() for days in range(7)]
    return {
        "candle_log": log,
        "partition_marks": _make_edge_case_watermarks(rng, log),
        "candle_records": _make_edge_case_records(rng, archive[:40] + archive[-18:]),
        "candle_archive": archive,
        "stock_listings": [
            ("000417", "tech", "chips", None, None),
            ("000100", "tech", "chips", dates[1], dates[3]),
            ("000200", "Tech", "chips", None, None),
            ("000300", None, None, None, None),
            ("000400", "idle", "chips", None, None),
        ],
        "stock_splits": [
            ("000417", dates[2], 1, 2),
            ("000417", dates[2], 1, 2),
            ("000417", dates[2], 2, 3),
            ("000417", dates[6], 5, 1),
            ("000100", None, 1, 2),
            ("000100", dates[1], 0, 2),
            ("000100", dates[1], 1, None),
            ("000400", dates[1], 1, 2),
        ],
        "trading_days": [
            (dates[0], session_time(0), session_time(390)),
            (dates[1], session_time(60, 1), session_time(203, 1)),
            (dates[2], session_time(2, 2), session_time(390, 2)),
            (dates[3], session_time(0, 3), session_time(4, 3)),
            (dates[4], session_time(-30, 4), session_time(390, 4)),
            (dates[6], session_time(0, 6), session_time(30, 6)),
            (session_time(days=16).date(), session_time(-30, 16), session_time(30, 16)),
        ],
    }


def make_edge_case_log(seed: int = 1, count: int = 700) -> list[tuple]:
    """Generate a message log with heavily duplicated candles, ties, clock skew, edge-case values and all error types."""
    rng, rows = random.Random(seed), []
    offsets = {
        ("candles", 0): 2**32 - 40,
        ("candles", 3): 0,
        ("candles", 6): 2**24 - 70,
        ("candles_retry", 0): 5,
        ("Candles", 0): 0,
    }
    for _ in range(count):
        label = rng.choice(["1m"] * 6 + ["5m"] * 4 + ["5M", "", None])
        minute = rng.choice([0, 5, 55, 60, 65, 125]) - (
            rng.randrange(3) if label == "1m" else 0
        )
        end = session_time(minute, rng.choice([14, 14, 17, 21]))
        topic, partition = topic_partition = rng.choice([*offsets][:3] * 4 + [*offsets])
        offsets[topic_partition] += rng.choice([1] * 30 + [2, 64, 130, 2**25])
        timestamp = end + timedelta(
            minutes=rng.choice([-1, 0, 0, 1, 10, 10.001, 25, -540, 780, 3000])
        )
        timestamp_fields = rng.choice(
            [(timestamp, 0)] * 30 + [(timestamp, 1), (MISSING_TIMESTAMP, -1)]
        )
        rows.append(
            make_message(
                _make_edge_case_payload(rng, end, label),
                offsets[topic_partition],
                partition,
                topic,
                *timestamp_fields
            )
        )
    return rows + messages([b'{"alive":true}', b"{}"], 9, topic="heartbeats")


def _make_edge_case_payload(
    rng: random.Random, end: datetime, label: str | None
) -> bytes | None:
    end_str = format_timestamp(end)
    overrides = [
        *[{}] * 24,
        *(
            {"open": None},
            {"close": math.nan},
            {"high": math.inf},
            {"low": 500},
            {"low": 0},
        ),
        *({"open": "100.5"}, {"low": []}, {"close": ABSENT}, {"window": None}),
        *(
            {"volume": 7},
            {"volume": "7"},
            {"note": {"close": [1, None]}},
            {"종목코드": ABSENT, "stock_code": "000100"},
        ),
        *(
            {"window": {"start": start, "end": end_str}}
            for start in ("pending", None, format_timestamp(end - timedelta(days=2)))
        ),
        *(
            {"window": {"start": end_str, "end": end_variant}}
            for end_variant in ("", None, end_str.lower(), end_str[:-3] + "Z")
        ),
    ]
    code = rng.choice(
        ["000417"] * 8 + ["000100"] * 4 + ["000417 ", "a/b=%41", 417, "", None]
    )
    value = payload(
        code,
        end,
        rng.choice([100.0, 100.0, 101.0, 80.0, 130.0]),
        label,
        **rng.choice(overrides)
    )
    corrupt_values = [
        None,
        value[:40],
        b"\xff" + value,
        b"\xef\xbb\xbf" + value,
        value + b" x",
        b"[" + value + b"]",
        b"",
    ]
    return rng.choice([value] * 60 + corrupt_values + [value.decode().encode("cp949")])


def _make_edge_case_watermarks(rng: random.Random, log: list[tuple]) -> list[tuple]:
    """Generate four nightly snapshots with high watermark regressions, expired unread offsets and failed lookups."""
    watermarks = [(session_time(780, 14), "unused", 0, 0, 0)]
    for topic, partition in sorted({row[2:4] for row in log} - {("Candles", 0)}):
        offsets = [row[4] for row in log if row[2:4] == (topic, partition)]
        for night, quantiles in enumerate(
            [(0, 0.3), (0.1, 0.2), (0.5, 0.8), (0.6, 0.99)]
        ):
            low, high = (
                offsets[int(quantile * len(offsets))] for quantile in quantiles
            )
            bounds = rng.choice([(low, high + 1)] * 4 + [(None, high), (low, None)])
            watermarks.append(
                (session_time(780, 14 + night), topic, partition, *bounds)
            )
    return watermarks


def _make_edge_case_archive(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.004) for _ in range(400)]
    rows = []
    stocks = [
        ("000417", 1, range(400)),
        ("000100", 1, range(30, 330, 2)),
        ("000200", 0, range(90, 140)),
        ("000300", -1, range(12)),
    ]
    for code, beta, slots in stocks:
        price = 100.0
        for index in slots:
            end = slot_end(index) + timedelta(seconds=rng.choice([0] * 40 + [61]))
            spike = rng.choice([1] * 80 + [1.2, 0.8])
            close = round(
                price
                * (1 + beta * (market_returns[index] + rng.gauss(0, 0.002)))
                * spike,
                1,
            )
            final_ohlc = (
                price,
                max(price, close) + rng.choice([0, 1]),
                min(price, close),
                close,
            )
            versions = [final_ohlc] * rng.choice([1] * 12 + [0, 2]) + [(price,) * 4] * (
                rng.random() < 0.05
            )
            rows += [
                (
                    format_timestamp(end),
                    *prices,
                    "5m",
                    end.year,
                    end.month,
                    end.day,
                    code,
                )
                for prices in versions
            ]
            price = close if spike == 1 else price

    invalid_values = [
        (0, None),
        (0, "2024-02-30T00:00:00.000Z"),
        (1, math.nan),
        (2, 1.0),
        (3, -1.0),
        (4, None),
        (5, " 5m"),
    ]
    for row in rng.sample(rows, 40):
        column, value = rng.choice(invalid_values)
        rows.append((*row[:column], value, *row[column + 1 :]))
    rows += [
        archive_row(code, session_time(5, 1))
        for code in (None, "", "A000417", " 417 ", "100", "AA100", "999999")
    ]
    dates = [
        (None, None, None),
        (2024, None, 1),
        (2024, 11, 31),
        (2024, 12, 8),
        (2024, 12, 32),
    ]
    rows += [(*archive_row()[:6], *date, "000100") for date in dates]
    # Add isolated bars a week before the rest and on both sides of the year boundary.
    isolated_bars = [
        ("000100", -7),
        ("000100", 14),
        ("000100", 15),
        ("000900", -7),
        ("000900", 14),
        ("000900", 16),
    ]
    return rows + [
        archive_row(code, session_time(5, days)) for code, days in isolated_bars
    ]


def _make_edge_case_records(
    rng: random.Random, archive_rows: list[tuple]
) -> list[tuple]:
    """Generate redelivered candles with tied timestamps, changed open prices and start times in other partitions."""
    records = []
    for offset, (end, open_price, high, low, close, label, *_, code) in enumerate(
        rng.choices(archive_rows, k=90)
    ):
        kafka_metadata = (rng.choice("ab"), offset % 2, offset, rng.randrange(3))
        start = rng.choice([end, end, None, format_timestamp(session_time(0, 2))])
        records.append(
            (
                *kafka_metadata,
                start,
                end,
                code,
                rng.choice([open_price, None, 7.0]),
                high,
                low,
                close,
                label,
            )
        )
    return records
