"""Small input tables for tests. All data, including the malformed lines, is synthetic."""

import random
import re
import uuid
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from featuresweep.sources.tables import SCHEMAS

_PARAM_GRIDS_TYPE = pa.list_(
    pa.list_(pa.struct({"param": pa.string(), "choices": pa.list_(pa.string())}))
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<phone_brand: string, device_model: string>>": pa.list_(
        pa.struct({"phone_brand": pa.string(), "device_model": pa.string()})
    ),
}

# The week starting on this date includes the hour skipped by the US daylight saving transition.
_START = datetime(2024, 3, 4)
_GROUPS = ["F23-", "M22-", "M39+", "m39+ "]
_BRANDS = [
    "acme",
    "Acme",
    " acme",
    "",
    None,
    "Ébène",
    "小米",
    "\U0001f4f1",
    "Ａ",
    "o'k\\",
]
_MODELS = ["X1", "M10", "M2", "", None, 'a,"b"\nc']
_CATEGORIES = [
    "Game-Card",
    "game_card",
    "Travel (Air/Rail)",
    None,
    "",
    "e-book",
    "mini-GAME-game-x",
    "tab\there",
    "no\xa0break",
    "（Wide） Ünï",
    " ( ) ",
    "reached by orphans",
    "never used",
]


def write_tables(base_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append each table's rows as a new Parquet file under `base_dir` and return that directory."""
    for name, rows in tables.items():
        schema, path = _arrow_schema(name), Path(base_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(base_dir)


def empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in SCHEMAS}


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, orphans, extreme IDs and hot keys (a third of rows)."""
    rng = random.Random(7)
    devices = [
        2**53,
        2**53 + 1,
        -(2**63),
        2**63 - 1,
        0,
        *(rng.getrandbits(62) for _ in range(175)),
    ]
    tables = _device_tables(rng, devices) | _search_tables(rng)
    tables["event_lines"] = _event_lines(rng, tables["device_events"])
    tables["holdout_predictions"] = _predictions(rng, devices[:60])
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _device_tables(rng: random.Random, devices: list[int]) -> dict[str, list[tuple]]:
    group_idx = {device: rng.choice([0, 0, 1, 1, 2, 3]) for device in devices}
    train_rows = [
        (
            d,
            _GROUPS[group_idx[d]][0],
            18 + 9 * group_idx[d] + rng.randrange(8),
            _GROUPS[group_idx[d]],
            3 * i,
        )
        for i, d in enumerate(devices[:120])
    ]
    train_rows += [
        (devices[120], None, None, None, 1),
        (devices[121], "F", 70, "alone", -5),
    ]
    test_devices = [*devices[115:160], *devices[175:], 1]
    phones = [
        (7 * i, rng.choice([devices[0], *rng.sample([None, *devices], 2)]))
        + (rng.choice(_BRANDS), rng.choice(_MODELS))
        for i in range(500)
    ]

    device_events = []
    app_events = [(None, 5), (None, None), (-1, 900), (-1, 901), (2, None)]
    for event_id in range(700):
        device = rng.choice([devices[1], *rng.sample([None] * 5 + devices[:170], 2)])
        ts = _START + timedelta(seconds=rng.randrange(7 * 86400))
        device_ts = rng.choice(
            [ts] * 20 + [None, datetime(2010, 1, 1), datetime(2024, 3, 10, 2, 30)]
        )
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 200_000]))
        device_events.append((event_id, device, device_ts, ts + delay))
        group_app = 10 * group_idx.get(device, 0) + rng.randrange(5)
        app_events += [
            (event_id, app) for app in (-3, group_app, rng.randrange(-20, 80))
        ]
    app_events += [(3, rng.randrange(10)) for _ in range(1000)]

    app_labels = [
        (app, rng.choice([0, rng.randrange(11), 99])) for app in [*range(-10, 60)] * 2
    ]
    return {
        "gender_age_train": train_rows,
        "gender_age_test": [(device, -i) for i, device in enumerate(test_devices)],
        "phone_brand_device_model": phones,
        "device_events": device_events,
        "app_events": app_events,
        "app_labels": app_labels
        + [(900, 11), (777, 12), (None, 50), (5, None), (70, None)],
        "label_categories": list(enumerate(_CATEGORIES)),
    }


def _event_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    ids = [
        "-0",
        "007",
        "+5",
        "1.0",
        "1e3",
        "٣",
        "NA",
        "",
        str(2**63),
        str(-(2**63)),
        "8\t",
        "9\n",
    ]
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024/03/10 02:30:00",
        "03/10/2024 02:30",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "0000-01-01 00:00:00",
        "2023-02-29 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-3-10 02:30:00",
        "2024-03-10",
        "2024-03-10 02:30:00Z",
        "N/A",
    ]
    lines = [
        None,
        "",
        "  ",
        "event_id,device_id,timestamp",
        " event_id ",
        "1,2",
        "1,2,3,4,5",
        ",,",
    ]
    lines += [f"{raw_id},1,{timestamps[0]}" for raw_id in ids] + [
        f"800, {raw_id} ,NULL" for raw_id in ids
    ]
    lines += [f"{900 + i // 2},NaN, {ts} " for i, ts in enumerate(timestamps)]
    for event_id, device, ts, _ in rng.choices(events[:40], k=60):
        lines.append(
            f"{event_id},{rng.choice([device, device, 4])},{ts}".replace("None", "")
        )
    return list(enumerate(lines + ["801,1,"] * 50))


def _search_tables(rng: random.Random) -> dict[str, list[tuple]]:
    base_grid = [
        ("b", ["1", "2"]),
        ("a", ["x", None, "x"]),
        ("B", ["line\nbreak\ttab"]),
    ]
    grids = {
        1: [base_grid],
        2: [
            None,
            [],
            [("a", [])],
            [("a", None)],
            [None, (None, ["1"]), ("a", []), *base_grid],
            base_grid,
        ],
        3: None,
        4: [],
        5: [[(name, list("012345")) for name in "abcd"], base_grid],
        6: [base_grid],
    }
    n_folds = {1: 3, 2: 2, 3: 2, 4: 2, 5: 1, 6: 0}
    spaces = [
        (run, "auc\r\n" * (run % 3), n_folds[run], _START, grids[run]) for run in grids
    ]
    fits = [
        (run, n, fold)
        for run in (1, 2, 3, 6, 99)
        for n in range(-1, 14)
        for fold in range(4)
    ]
    fits = rng.choices(fits, k=700) + [(5, n, 0) for n in range(0, 1305, 3)]
    scores = [0.25, 0.5, 0.75, 0.75 + 5e-10, -1.125] * 4 + [None, nan, inf, -inf]
    log = [
        (fit_id, *fit, rng.choice([10, 30, 0, None]), rng.choice(scores), 1.0, _START)
        for fit_id, fit in enumerate(fits)
    ]
    return {
        "search_spaces": spaces,
        "fit_log": log + rng.sample(log, 50) + log[:1] * 500,
    }


def _predictions(rng: random.Random, devices: list[int]) -> list[tuple]:
    rows = []
    for sweep, n_classes in (("two", 2), ("four", 4)):
        for candidate_no in range(3):
            for i, device in enumerate(devices):
                probs = [
                    rng.choice([0.0, 1.0, round(rng.random(), 1)])
                    for _ in range(n_classes)
                ]
                edge_cases = [
                    None,
                    [],
                    [None, 1.0],
                    [nan, 0.5],
                    [1.5, 0.0],
                    [-0.0, 1.0],
                    probs + [0.3],
                ]
                label = rng.choice([*range(n_classes)] * 8 + [None, -1, n_classes])
                sampled_probs = rng.choice([probs] * 30 + edge_cases)
                rows.append((device, sweep, candidate_no, i % 3, label, sampled_probs))
    unscorable = [(1, "none", 0, 0, None, None), (1, "one class", 0, 0, 0, [1.0])]
    return rows + rng.sample(rows, 40) + unscorable


def _arrow_schema(table_name: str) -> pa.Schema:
    columns = re.findall(r"(\w+) (\w+(?:<.*>)?)", SCHEMAS[table_name])
    return pa.schema(
        {
            column: _ARROW_TYPES.get(dtype, _PARAM_GRIDS_TYPE)
            for column, dtype in columns
        }
    )
