"""Generate small input tables covering the known edge cases in logs. All names and texts are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
BOOLEAN = pa.bool_()

HOT_AGENT, HOT_REQUEST = "helpdesk_agent_v3", 7
AGENTS = [
    HOT_AGENT,
    HOT_AGENT,
    HOT_AGENT,
    "HELPDESK_AGENT_V3",
    "beta",
    "beta",
    "it's/a=b",
    "",
    "NULL",
    None,
]
CATEGORIES = [
    "web",
    "web",
    "web",
    "WEB",
    "web ",
    "",
    "NULL",
    None,
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
]
WORDS = [
    *"alpha beta gamma delta omega sigma kappa theta lambda zeta iota cat dog".split(),
    *'cat. (Alpha) BETA, .... don\'t "gamma" NEVER, never-ending nevertheless _always unproven'.split(),
    "without a doubt",
    *[
        "\u039f\u0394\u039f\u03a3",
        "\u03bf\u03b4\u03bf\u03c2",
        "\u0130\u0130\u0130",
        "\U0001f600" * 3,
    ],
]
SPACES = [" "] * 12 + [
    "  ",
    "\t",
    "\n",
    "\u00a0",
    "\u001c",
    "\u2009",
    "\u3000",
    "\u200b",
]
NUMERIC_STRINGS = [
    "",
    " 2.5 ",
    "n/a",
    "NaN",
    "Infinity",
    "+3.5",
    "1e1",
    "4,5",
    ".5",
    "7.",
    "1d",
    "0x10",
    None,
]

_LOG_START = datetime(2025, 3, 21, tzinfo=timezone.utc)
_BASELINE_START = datetime(2025, 2, 22, tzinfo=timezone.utc)


def write_tables(output_dir: Path, size: int, seed: int = 11) -> str:
    """Write all input tables as Parquet, with about `size` rows each, and return the output directory."""
    generator = _RowGenerator(random.Random(seed))
    tables = {
        "monitor_config": [generator.monitor(i) for i in range(min(size, 24))],
        "late_labels": generator.with_repeats(
            [generator.label(i) for i in range(size)]
        ),
        "response_reviews": [generator.review(i) for i in range(size)],
        "serving_payloads": [generator.payload(i) for i in range(size // 10)],
        "events": generator.with_repeats([generator.event(i) for i in range(size)]),
    }
    schema_samples = {
        "monitor_config": generator.monitor(0),
        "monitor_drafts": _RowGenerator(random.Random(seed)).draft(0),
        "late_labels": generator.label(0),
        "response_reviews": generator.review(0),
        "serving_payloads": generator.payload(0),
        "events": generator.event(0),
    }
    for model_type, make_row in {
        "agent": generator.agent,
        "classifier": generator.classifier,
        "regressor": generator.regressor,
    }.items():
        for dataset in ("baseline", "log"):
            tables[f"{model_type}_{dataset}"] = generator.with_repeats(
                [make_row(dataset == "log") for _ in range(size)]
            )
            schema_samples[f"{model_type}_{dataset}"] = make_row(True)
    tables["monitor_drafts"] = [generator.draft(i) for i in range(min(size, 30))]
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, data_type)
                for column, (data_type, _) in schema_samples[name].items()
            ]
        )
        records = [
            {column: value for column, (_, value) in row.items()} for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _RowGenerator:
    """Generates random rows as dicts mapping each column name to an (Arrow type, value) pair."""

    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.chance.sample(rows, len(rows) // 10)

    def number(self, mean: float) -> float | None:
        if self.chance.random() < 0.15:
            return self.pick([None, None, math.nan, math.inf, -math.inf, 0.0, -0.0])
        return round(self.chance.gauss(mean, 2), 1)

    def text(self, word_limit: int) -> str | None:
        word_count = self.chance.randrange(-1, word_limit)
        return (
            None
            if word_count < 0
            else "".join(
                self.pick(WORDS) + self.pick(SPACES) for _ in range(word_count)
            )
        )

    def time(self, start: datetime, days: int) -> datetime:
        """Return a random timestamp, concentrated on and just before a few hour boundaries."""
        offset = timedelta(
            days=self.chance.randrange(days), hours=self.pick([0, 1, 2, 22, 23])
        )
        return (
            start
            + offset
            + timedelta(microseconds=self.pick([0, 0, -1, 1_800_000_000]))
        )

    def request_id(self) -> int:
        return (
            HOT_REQUEST
            if self.chance.random() < 1 / 3
            else self.chance.randrange(-20, 300)
        )

    def request(self, is_log: bool) -> dict:
        event_ts = (
            self.time(_LOG_START, 12) if is_log else self.time(_BASELINE_START, 27)
        )
        ingest_ts = event_ts + timedelta(
            hours=self.pick([0, 0, 0, 6, 70]), microseconds=self.pick([0, 1])
        )
        if self.chance.random() < 0.06:
            pre_epoch_ts = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
            event_ts = self.pick([None, None, pre_epoch_ts, event_ts + timedelta(60)])
        return {
            "request_id": (LONG, self.request_id()),
            "event_ts": (UTC_TIMESTAMP, event_ts),
            "ingest_ts": (UTC_TIMESTAMP, ingest_ts),
            "agent_name": (TEXT, self.pick([*AGENTS, "new" if is_log else "retired"])),
            "feature_1": (DOUBLE, self.number(float(is_log))),
            "feature_2": (
                DOUBLE,
                self.pick(
                    [None, 1e9 + self.chance.random(), 1e9 + self.chance.random()]
                ),
            ),
            "feature_3": (DOUBLE, self.pick([0.0, 1.0])),
        }

    def categories(self, is_log: bool) -> dict:
        return {
            "feature_cat_1": (TEXT, self.pick(CATEGORIES)),
            "feature_cat_2": (
                TEXT,
                self.pick(
                    ["basic", "basic", "bin_1", None, "new" if is_log else "old"]
                ),
            ),
        }

    def agent(self, is_log: bool) -> dict:
        word_limits = {
            "prompt": 6,
            "response": 12,
            "retrieved_context": 40,
            "expected_answer": 4,
        }
        return {
            **self.request(is_log),
            **self.categories(is_log),
            "feature_cat_3": (
                TEXT,
                self.pick(["hot", "", None, f"account_{self.chance.randrange(60)}"]),
            ),
            **{
                name: (TEXT, self.text(word_limit))
                for name, word_limit in word_limits.items()
            },
        }

    def class_name(self) -> tuple:
        return TEXT, self.pick(["yes", "yes", "yes", "no", "YES", " ", None])

    def classifier(self, is_log: bool) -> dict:
        outcome = {"prediction": self.class_name(), "label": self.class_name()}
        return {**self.request(is_log), **self.categories(is_log), **outcome}

    def regressor(self, is_log: bool) -> dict:
        def generate_outcome() -> tuple:
            return DOUBLE, (
                self.number(5)
                if self.chance.random() < 0.1
                else self.chance.gauss(5, 2)
            )

        return {
            **self.request(is_log),
            **{f"feature_{i}": (DOUBLE, self.number(i - 8)) for i in range(4, 17)},
            "feature_17": (DOUBLE, 3.0),
            "feature_18": (DOUBLE, self.number(0) if is_log else None),
            "feature_19": (pa.float32(), self.number(0)),
            "feature_20": (INT, self.chance.randrange(6)),
            "feature_21": (LONG, 2**60 + self.chance.randrange(4000)),
            "feature_22": (
                pa.decimal128(12, 2),
                Decimal(self.chance.randrange(900)) / 100,
            ),
            "feature_23": (
                TEXT,
                self.pick([*NUMERIC_STRINGS, str(self.chance.randrange(20))]),
            ),
            "feature_24": (BOOLEAN, self.pick([True, False, None])),
            **self.categories(is_log),
            "feature_cat_3": (INT, self.pick([-1, 0, 12, None])),
            "feature_cat_4": (BOOLEAN, self.pick([True, False, None])),
            "prediction": generate_outcome(),
            "label": generate_outcome(),
        }

    def monitor(self, index: int) -> dict:
        numeric_choices = [
            [],
            ["feature_1", "feature_1", "featur_2", None],
            ["feature_1", "feature_2", "feature_cat_1"],
        ]
        categorical_choices = [
            [],
            ["feature_cat_2", "feature_1"],
            ["feature_cat_1", "feature_cat_2"],
        ]
        return {
            "model_name": (TEXT, f"monitor_{index}" if index else ""),
            "model_type": (
                TEXT,
                ["llm_agent", "classification", "regression", "llm_agent", "LLM_AGENT"][
                    index % 5
                ],
            ),
            "agent_filter": (
                TEXT,
                self.pick(
                    [None, None, HOT_AGENT, HOT_AGENT, "", "new", "all", "nobody"]
                ),
            ),
            "use_context": (BOOLEAN, index % 3 > 0),
            "numeric_features": (pa.list_(TEXT), self.pick(numeric_choices)),
            "categorical_features": (pa.list_(TEXT), self.pick(categorical_choices)),
            "time_grain": (TEXT, self.pick(["day", "hour", "Hour"])),
            "baseline_lookback_days": (INT, self.pick([30, 30, 20, 0])),
            "scoring_lookback_days": (INT, self.pick([7, 7, 2, -1, 30_000])),
            "psi_warn": (DOUBLE, self.pick([0.1, 2.0, 9.0])),
            "psi_crit": (DOUBLE, self.pick([0.25, 5.0, 20.0])),
            "hallucination_warn": (DOUBLE, self.pick([0.05, 0.5])),
            "hallucination_crit": (DOUBLE, self.pick([0.1, 1.0])),
        }

    def draft(self, index: int) -> dict:
        column_choices = {
            "timestamp_col": ["ingest_ts", "ingest_ts", "EVENT_TS"],
            "agent_name_col": ["feature_cat_1", "request_id"],
            "prediction_col": ["label", "feature_4", "feature_cat_2"],
            "label_col": ["label", ""],
            "response_col": ["prompt", "expected_answer"],
            "context_col": ["response", "documents"],
        }
        feature_overrides = {
            "numeric_features": (
                pa.list_(TEXT),
                ["feature_1", "feature_22", "feature_23", "feature_25", None],
            ),
            "categorical_features": (
                pa.list_(TEXT),
                ["feature_cat_3", "feature_cat_4"],
            ),
        }
        column_overrides = {
            name: (TEXT, self.pick([None] * 4 + choices))
            for name, choices in column_choices.items()
        }
        return (
            self.monitor(index)
            | (feature_overrides if index % 2 else {})
            | column_overrides
        )

    def label(self, label_id: int) -> dict:
        return {
            "label_id": (LONG, label_id),
            "request_id": (LONG, self.request_id()),
            "labeled_ts": (UTC_TIMESTAMP, self.time(_LOG_START, 16)),
            "label": self.class_name(),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": (LONG, review_id),
            "request_id": (LONG, self.request_id()),
            "reviewed_ts": (UTC_TIMESTAMP, self.time(_LOG_START, 2)),
            "hallucinated": (BOOLEAN, self.pick([True, False, None])),
        }

    def payload(self, line_id: int) -> dict:
        record = json.dumps(
            {
                "request_id": self.request_id(),
                "event_ts": self.time(_LOG_START, 12).isoformat(),
            }
        )
        return {
            "line_id": (LONG, line_id),
            "received_ts": (UTC_TIMESTAMP, self.time(_LOG_START, 12)),
            "payload": (TEXT, self.pick([record, record, record[:-1], "[]", None])),
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": (LONG, event_id),
            "ts": (
                pa.timestamp("us"),
                None if event_id % 40 == 1 else self.time(datetime(2023, 12, 29), 35),
            ),
            "user_id": (LONG, self.pick([None, 1, 1, self.chance.randrange(30)])),
            "event_type": (TEXT, self.pick(CATEGORIES)),
            "value": (DOUBLE, self.number(10)),
        }
