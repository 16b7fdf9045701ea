"""Synthetic input tables with deliberately corrupted values, duplicates and a skewed key."""

from __future__ import annotations

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

from featuremill.sources.schemas import (
    CHANNELS,
    FEATURES,
    INDICATORS,
    READINGS,
    TRAIT_CLASSES,
)
from tests.support import write_rows

NULL_AND_NON_FINITE = [None, nan, inf, -inf]


def make_sample_lines(rng: random.Random, count: int) -> list[str]:
    """Generate well-formed lines for a recording file."""
    return [
        " ".join(str(rng.randint(-3000, 3000)) for _ in CHANNELS) for _ in range(count)
    ]


def _make_samples(rng: random.Random) -> list[dict]:
    def sample_noise(_index: int, _channel: str) -> int:
        return rng.randint(-2000, 2000)

    recordings = {
        -7: (53, sample_noise),
        1: (54, sample_noise),
        2: (441, sample_noise),
        3: (1100, sample_noise),
        4: (64, lambda index, channel: 0),
        5: (
            130,
            lambda index, channel: (
                0 if channel.startswith("g") else sample_noise(index, channel)
            ),
        ),
        6: (
            120,
            lambda index, channel: (
                32767 if index < 12 else sample_noise(index, channel)
            ),
        ),
        7: (81, lambda index, channel: rng.randint(-2, 1)),
        8: (60, lambda index, channel: None if channel == "gy" else 5),
        9: (
            70,
            lambda index, channel: (
                None if index % 9 == 0 else sample_noise(index, channel)
            ),
        ),
    }
    rows = [
        {
            "unique_id": key,
            "sample_idx": index**3,
            **{channel: value_fn(index, channel) for channel in CHANNELS},
        }
        for key, (length, value_fn) in recordings.items()
        for index in range(length)
    ]
    return rng.sample(rows + rows[::11], len(rows) + len(rows[::11]))


def make_recording_files(rng: random.Random) -> list[dict]:
    """Generate raw recording file rows whose paths sort in ``file_no`` order."""
    malformed_lines = [
        "",
        "1 2 3 4 5",
        "1  2 3 4 5 6",
        "1\t2 3 4 5 6",
        " 1 2 3 4 5 6",
        "1 2 3 4 5 6.0",
        "1 2 3 4 5 " + "9" * 19,
    ]
    parseable_lines = [
        "+1 -2 003 4 5 6 extra",
        "1 2 3 4 5 6 ",
        "1 2 3 4 5 6",
        "1 2 3 4 5 6",
    ]
    files = [
        ("1.txt", "\n".join(["Ax Ay Az", *make_sample_lines(rng, 90)])),
        (
            "hall 2/2.txt",
            "\r\n".join(
                [
                    "",
                    *make_sample_lines(rng, 30),
                    *malformed_lines,
                    *make_sample_lines(rng, 30),
                    "",
                ]
            ),
        ),
        ("20.txt", "\r".join([*make_sample_lines(rng, 55), *parseable_lines])),
        ("21.txt", "\n".join(make_sample_lines(rng, 700))),
        ("22.txt", "\n".join(make_sample_lines(rng, 80))),
        ("0022.txt", ""),
        ("3.txt", "only a first line"),
        ("23.txt", "\n".join(make_sample_lines(rng, 70))),
        ("23.txt", "\n".join(make_sample_lines(rng, 54))),
        ("1.txt", "\n".join(make_sample_lines(rng, 60))),
        *(
            (name, "\n".join(make_sample_lines(rng, 60)))
            for name in ("24.TXT", "25.txt.bak", "26 copy.txt", "٣.txt")
        ),
    ]
    return [
        {"file_no": file_no, "file_path": f"drop_{file_no:03d}/{name}", "body": body}
        for file_no, (name, body) in enumerate(files)
    ]


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.03
) -> float | None:
    return rng.choice(NULL_AND_NON_FINITE) if rng.random() < probability else value


def _make_segments(rng: random.Random) -> list[dict]:
    lengths = {1: 27, 2: 27, 3: 400, 4: 1, 5: 12, 6: 27, 7: 27, 8: 27, 9: 3, 30: 27}
    datasets = {7: "test", 8: "test", 9: "other"}
    return [
        {
            "unique_id": key,
            "segment": 2 * index if key == 5 else index,
            "dataset": datasets.get(key, "train"),
            **{
                name: _maybe_corrupt(
                    rng, round(rng.gauss(0, 50), 2), 1 if key == 6 else 0.03
                )
                for name in FEATURES
            },
            "g_entropy": None,
        }
        for key, length in lengths.items()
        for index in range(length)
    ] + [{"unique_id": 31, "segment": 0, "dataset": "train"}]


def _make_metadata() -> list[dict]:
    columns = ["unique_id", "player_id", *TRAIT_CLASSES]
    rows = [
        (1, 10, 1, 2, 0, 5),
        (1, 10, 1, 2, 0, 5),
        (2, 10, 2, 2, 2, 10),
        (3, 10, 2, 2, None, 2),
        (4, None, 1, 2, 1, 3),
        (5, 11, 7, None, 2, 5),
        (6, 12, 1, 2, 0, None),
        (7, None, None, None, None, None),
        (99, 13, 1, 1, 1, 4),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_scores(rng: random.Random) -> list[dict]:
    def make_probs(num_classes: int) -> list[float | None] | None:
        valid = [rng.randint(0, 8) / 8 for _ in range(num_classes)]
        invalid_variants = [
            None,
            [],
            valid[1:],
            [*valid, 0.0],
            [nan, *valid[1:]],
            [None, *valid[1:]],
            [1.5, *valid[1:]],
        ]
        return rng.choice(invalid_variants) if rng.random() < 0.1 else valid

    class_counts = {
        **{trait: len(classes) for trait, classes in TRAIT_CLASSES.items()},
        "height": 2,
    }
    rows = [
        {
            "unique_id": key,
            "segment": segment,
            "trait": trait,
            "model_name": model,
            "probs": make_probs(num_classes),
        }
        for key in range(1, 9)
        for segment in range(40 if key == 3 else 2)
        for trait, num_classes in class_counts.items()
        for model in ("boost_a", "forest", "")
    ]
    return [
        *rows,
        *rows[::7],
        {"unique_id": 50, "segment": 0, "trait": "gender", "model_name": "forest"},
    ]


def _make_flows(rng: random.Random) -> list[dict]:
    ids = [
        "plain",
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "plain",
        "null",
        "台積電",
        "back\\slash",
    ]
    values = [0.0, 60.0, 61.0, -1e-6, -12.5, 80.25]
    return [
        {
            "row_no": 3 * i,
            "id": ids[i % len(ids)],
            "surge": rng.choice([0, 0, 0, 1, None, 2]),
            **{
                name: _maybe_corrupt(rng, rng.choice([*values, rng.gauss(0, 30)]))
                for name in INDICATORS
            },
            "foreign_d20_absorb_pct": 0.1,
        }
        for i in range(120)
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    dates = [
        "2020/2/29",
        "2021/2/29",
        "2021/01/03",
        "2021/1/3",
        "2020/12/31",
        "1000/1/1",
        "1582/10/10",
        "0999/1/1",
    ]
    dates += ["2020-06-09", " 2020/6/9", "2020/6/9\n", "2020/13/1", "2020/6/1", None]
    raw_readings = [
        "X",
        "T",
        "/",
        "...",
        " X",
        "--",
        "",
        None,
        "1e3",
        ".5",
        "5.",
        "NaN",
        "0",
        "-0.0",
        " 12.50 ",
        "+7",
        "1\t",
    ]
    return [
        {
            "id": 5 * i - 40,
            "dataset": rng.choice(["train"] * 8 + ["test", "Train"]),
            "obs_date": rng.choice(dates),
            "lat": _maybe_corrupt(rng, rng.choice([24.0, 24.5, 0.0, -0.0, 90.0, 91.0])),
            "lon": _maybe_corrupt(rng, rng.choice([120.0, 179.99, -179.99])),
            "angle": _maybe_corrupt(
                rng, rng.choice([0.0, 60.0, 90.0, 95.0, -160.0, 97.0])
            ),
            "capacity": _maybe_corrupt(rng, 99.0),
            "site": rng.choice(
                ["Brisk"] * 9 + ["Averlo", "brisk ", "Ossiby", "", None]
            ),
            "panel": rng.choice(["b", "B", "é", "𝒜", "Ａ", "", None, f"rare {i % 50}"]),
            **{
                name: rng.choice([*raw_readings, *[f"{rng.uniform(-5, 40):.1f}"] * 20])
                for name in READINGS
            },
            "generation": _maybe_corrupt(rng, float(rng.randint(0, 2000))),
        }
        for i in range(700)
    ]


def _make_forecasts(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        datetime(2021, 1, 1),
        datetime(2021, 1, 1),
        datetime(2021, 3, 14, 2, 30),
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "id": rng.choice([0, 0, 1, *range(-40, 60, 5)]),
            "issued_at": rng.choice(timestamps),
            "predicted": _maybe_corrupt(rng, rng.uniform(0, 2000), 0.2),
        }
        for forecast_id in rng.sample(range(1000), 90)
    ]
    return rows + rows[::4]


def make_posts() -> list[dict]:
    """Return posts covering whitespace, Unicode and span edge cases."""
    rows = [
        ("so happy today", "happy", "positive"),
        ("  So\u00a0very\t\r\nsad\x1c now\u3000", "very \n sad", "negative"),
        ("unhappy, happy", "happy", "positive"),
        ("🙂 café 🙂 naïve", "🙂 naïve", "neutral"),
        ("İZ ΟΔΟΣ Straße", "ΟΔΟΣ", "negative"),
        ('she said "fine", <|endoftext|> back\\', '"fine",', "neutral"),
        ("zero\u200bwidth stays", "Stays", "positive"),
        (" ".join(["word"] * 306 + ["kept"]), "kept", "positive"),
        (" ".join(["word"] * 306 + ["kept", "lost"]), "kept lost", "positive"),
        (" ".join(["word"] * 400 + ["lost"]), "lost", "negative"),
        (None, None, "neutral"),
        ("", " ", "neutral"),
        ("something", "something", "Positive"),
        ("something else", "else", None),
    ]
    return [
        dict(zip(["text_id", "text", "selected_text", "sentiment"], (7 * i, *row)))
        for i, row in enumerate(rows)
    ]


def _make_span_scores(rng: random.Random) -> list[dict]:
    predictions = ["HAPPY happy", None, "happy,", "NAÏVE", "οδος", "", "stays", "kept"]
    start_prob_overrides = {
        1: [0.0, 0.0],
        2: [1.0],
        5: [0.5, nan],
        6: [],
        7: [0.0, 0.25, 0.0],
    }
    rows = [
        {
            "text_id": 7 * i,
            "predicted_text": predictions[i % len(predictions)] if i != 10 else None,
            "start_probs": start_prob_overrides.get(
                i, [rng.random() for _ in range(8)]
            ),
            "end_probs": [rng.random() for _ in range(310)],
        }
        for i in range(16)
    ]
    return rows + rows[:3]


def _make_layers(rng: random.Random) -> list[dict]:
    """Generate out-of-order layers whose outputs overflow a naive softmax and tie exactly on all-zero rows."""
    return [
        {
            "layer_no": layer_no,
            "weights": [rng.gauss(0, 2) for _ in range(input_dim * units)],
            "bias": [0.0] * units,
        }
        for layer_no, input_dim, units in [(10, 6, 3), (-2, len(FEATURES), 6)]
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all edge-case tables to ``data_dir``."""
    rng = random.Random(5)
    tables = {
        "swing_samples": _make_samples(rng),
        "swing_files": make_recording_files(rng),
        "swing_segments": _make_segments(rng),
        "swing_info": _make_metadata(),
        "swing_scores": _make_scores(rng),
        "broker_flows": _make_flows(rng),
        "solar_days": _make_reports(rng),
        "solar_forecasts": _make_forecasts(rng),
        "span_texts": make_posts(),
        "span_scores": _make_span_scores(rng),
        "net_layers": _make_layers(rng),
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rows)
