"""Synthetic input tables whose labels follow simple rules that a model should learn."""

from __future__ import annotations

import random
from math import inf, nan
from pathlib import Path

from featuremill.sources.schemas import FEATURES, INDICATORS, READINGS, TRAIT_CLASSES
from tests.support import write_rows

TRAINING_PLAYERS = 60
TEST_PLAYERS = 12


def get_player_traits(player_id: int) -> dict[str, int]:
    """Return a player's ground-truth traits. Each recording's ID equals its player ID."""
    rng = random.Random(player_id)
    return {trait: rng.choice(classes) for trait, classes in TRAIT_CLASSES.items()}


def _make_segments(rng: random.Random) -> list[dict]:
    """Generate segments in which each trait shifts the mean of every fourth feature."""
    rows = [
        {
            "unique_id": player_id,
            "segment": segment,
            "dataset": "train" if player_id < TRAINING_PLAYERS else "test",
            **{
                name: rng.gauss(6 * labels[i % 4], 1) for i, name in enumerate(FEATURES)
            },
        }
        for player_id in range(TRAINING_PLAYERS + TEST_PLAYERS)
        for labels in [list(get_player_traits(player_id).values())]
        for segment in range(8)
    ]
    for row, value in zip(rows[::50], [None, nan, inf, -inf]):
        row["a_kurt"] = value
    return [*rows, {"unique_id": 1000, "segment": 0, "dataset": "train"}]


def _make_metadata() -> list[dict]:
    rows = [
        {"unique_id": player_id, "player_id": player_id, **get_player_traits(player_id)}
        for player_id in range(TRAINING_PLAYERS)
    ]
    rows[0]["level"] = None
    return [*rows, *rows[:5], {"unique_id": TRAINING_PLAYERS}]


def is_surge(row: dict) -> bool:
    """Return the ground-truth surge label for a broker flow row."""
    return row["foreign_d1_strength"] - row["foreign_d3_strength"] > 14


def _make_flows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "row_no": 2 * i,
            "id": f"row-{i // 2}",
            **{name: rng.gauss(20 * (i % 5), 10) for name in INDICATORS},
        }
        for i in range(700)
    ]
    for i, row in enumerate(rows):
        row["surge"] = None if i % 7 == 0 else int(is_surge(row))
        row["volume"] = rng.choice([None, nan, inf, 1000.0])
    return rows


def _make_reports(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(560):
        plant = i % 14
        irradiance = round(rng.uniform(2, 25), 1)
        rows.append(
            {
                "id": 3 * i,
                "dataset": "train" if i < 500 else "test",
                "obs_date": f"2021/{rng.randint(1, 12)}/{rng.randint(1, 31)}",
                "lat": 24 + plant / 10,
                "lon": 120 + plant % 3 if i % 101 else None,
                "angle": 10.0,
                "capacity": 100.0 + 30 * plant,
                "site": "Brisk" if i < 550 else "Unheard",
                "panel": "mono" if i < 555 else "new",
                **{
                    name: rng.choice(["X", f"{rng.uniform(0, 30):.1f}"])
                    for name in READINGS
                },
                "irradiance": str(irradiance),
                "generation": (100 + 30 * plant) * irradiance / 4 if i < 500 else None,
            }
        )
    return rows


def _make_posts(rng: random.Random) -> list[dict]:
    sentiment_phrases = {
        "positive": ["lovely", "really great"],
        "negative": ["awful", "so sad"],
        "neutral": ["table"],
    }
    rows = []
    for i in range(600):
        sentiment = rng.choice(list(sentiment_phrases))
        words = rng.choices("we the it on rain shop film tea".split(), k=7)
        phrase = rng.choice(sentiment_phrases[sentiment])
        words.insert(rng.randint(0, 7), phrase)
        text = " ".join(words)
        selected_text = text if sentiment == "neutral" else phrase
        rows.append(
            {
                "text_id": 2 * i,
                "text": text,
                "selected_text": selected_text,
                "sentiment": sentiment,
            }
        )
    return [
        *rows,
        {"text_id": 1, "sentiment": "neutral"},
        {"text_id": 3, "text": "!!! ...", "sentiment": "positive"},
    ]


def write_synthetic_tables(data_dir: Path) -> None:
    """Write all synthetic tables to ``data_dir``."""
    rng = random.Random(11)
    tables = {
        "swing_segments": _make_segments(rng),
        "swing_info": _make_metadata(),
        "broker_flows": _make_flows(rng),
        "solar_days": _make_reports(rng),
        "solar_template": [
            {"id": key, "generation": 0.0} for key in [1, 3, *range(1500, 1677, 3)]
        ],
        "span_texts": _make_posts(rng),
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rows)
