"""Small edge-case versions of all six tables. All data is synthetic, including malformed lines."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HOT_PLACE_ID = 417
READING_FIELDS = [
    ("place_id", pa.int64()),
    ("obs_year", pa.int32()),
    ("mean_light", pa.float64()),
    ("sum_light", pa.float64()),
    ("land_price", pa.float64()),
]
ROW_ID_FIELDS = [("row_id", pa.int64())]
UPDATE_FIELDS = [("update_id", pa.int64()), ("issued_at", pa.timestamp("us", "UTC"))]

EDGE_CASE_READINGS = [
    (None, None, None, None, None),
    (None, 1990, 63.0, 630.0, 5.0),
    (-3, 1999, 2.0, 20.0, -0.5),
    (-3, 2030, -0.001, 20.0, 0.0),
    (2**62 + 1, 2005, 0.0, 0.0, 1e-300),
    (2**62 + 2, 2005, 0.0, 3.5, -1.0),
    (900, None, 63.0, 630.0, inf),
    (901, 2001, None, None, 10.0),
    (902, 2003, inf, nan, nan),
    (903, 2004, 1.0, 5.0, 7.0),
    (903, 2004, 2.0, 5.0, 7.0),
    *[(904, year, 63.0, 0.1, 900.0) for year in range(2001, 2023)],
]

CSV_FILES = {
    ("train.csv", "PlaceID,Year,MeanLight,SumLight,Note,AverageLandPrice"): [
        "",
        "   ",
        ",,,,,",
        ",,,,,,",
        "7",
        " 7 , +2002 , 1. , .5 ,  , 1E+2 ",
        '7,2003,NA,n/a,"a, ""quoted"" note へ",NULL',
        '7,2004,inf,-INF,"' + 'long, ""note"" ' * 2000 + '",1e999',
        '"7"," 2005 ","",NaN,"","-0.5"',
        '7,2006,1,2,"unclosed,3',
        "7,2007,1,5,2,note,3",
        "PlaceID,Year,MeanLight,SumLight,Note,AverageLandPrice",
        "9223372036854775807,-2147483648,1,2,,3",
        "9223372036854775808,2001,1,2,,3",
        "7,2147483648,1,2,,3",
        "7.0,2001,x,2,,3",
        "inf,-inf,1,2,,3",
        "7,２００１,1,2,,3",
        "7,2001,１８,2,,3",
        "7,2001,1d,2,,3",
        "7,2001,0x10,2,,3",
        "7,2001,+inf,2,,3",
        "7,2001,1,Infinity,,3",
        "7,2001,1,2,,\t3",
        "7,2001,.,2,,3",
        '7,2001,"1"2,2,,3',
    ],
    ("evaluation.csv", '"Year","PlaceID","Sen,""sor","SumLight"'): [
        '"2001","8","KV-1","2.5"'
    ],
    ("evaluation.csv", "placeid,Year"): ["junk,2001"],
    ("evaluation.csv", "PlaceID,Year"): [],
    ("Train.csv", "PlaceID,Year,MeanLight"): ["9,2001,1"],
    ("train.csv", None): ["1,2001", "", '"'],
}


def _table(rows, fields):
    schema = pa.schema(fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def readings(rng, place_ids, years=range(2001, 2023), n_hot=0):
    """Generate time series in which price correlates with brightness.

    The data includes missing years, duplicates, null or non-finite values and out-of-order rows.
    """
    keys = [
        (place_id, year)
        for place_id in place_ids
        for year in years
        if rng.random() > 0.15
    ]
    keys += [(HOT_PLACE_ID, int(rng.choice(years))) for _ in range(n_hot)]
    keys += [(None, int(rng.choice(years))) for _ in range(n_hot // 6)]
    base_light = {
        place_id: rng.uniform(0, 70) for place_id in [*place_ids, HOT_PLACE_ID, None]
    }
    pixel_counts = {place_id: rng.uniform(20, 400) for place_id in base_light}
    rows = []
    for place_id, year in keys:
        light = min(63.0, round(base_light[place_id] * rng.uniform(0.8, 1.2), 1))
        price = float(np.expm1(2 + light / 12 + rng.normal(0, 0.1)))
        row = [
            place_id,
            year,
            light,
            light * pixel_counts[place_id] * rng.uniform(0.9, 1.1),
            price,
        ]
        if rng.random() < 0.12:
            col_index = int(rng.integers(1, 5))
            row[col_index] = (
                None if col_index == 1 else [None, nan, inf, -inf][rng.integers(4)]
            )
        rows += [tuple(row)] * (2 if rng.random() < 0.03 else 1)
    arrival_times = np.arange(len(rows)) + rng.exponential(3, len(rows))
    return [rows[i] for i in arrival_times.argsort()]


def _assign_sparse_ids(rng, rows):
    """Assign increasing IDs with occasional very large gaps and return the rows in random order."""
    ids = np.cumsum(np.where(rng.random(len(rows)) < 0.01, 2**55 + 1, 1)) - 40
    return [(int(ids[i]), *rows[i]) for i in rng.permutation(len(rows))]


def _build_csv_lines_table(rng):
    def to_csv_line(values):
        return ",".join("" if value is None else str(value) for value in values)

    files = {
        ("train.csv", "PlaceID,Year,MeanLight,SumLight,AverageLandPrice"): map(
            to_csv_line, readings(rng, range(200, 230), n_hot=200)
        ),
        ("evaluation.csv", "SumLight,MeanLight,Year,PlaceID"): (
            to_csv_line(row[3::-1]) for row in readings(rng, range(228, 236))
        ),
        **CSV_FILES,
    }
    lines = [
        (folder, 10 * file_id, line_no, text)
        for file_id, ((folder, header), body) in enumerate(files.items())
        for line_no, text in enumerate([header, *body], start=1)
        if text is not None
    ]
    source_fields = [
        ("folder", pa.string()),
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
    ]
    fields = [("line_id", pa.int64()), *source_fields, ("line_text", pa.string())]
    return _table(_assign_sparse_ids(rng, lines), fields)


def _build_updates_table(rng):
    rows = (
        readings(rng, range(35, 55), range(2015, 2024), n_hot=150) + EDGE_CASE_READINGS
    )
    rows += readings(rng, range(38, 44), range(1995, 2024))
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    updates = [
        (update_id, start_time + timedelta(days=int(rng.integers(4)) * 25), *rows[i])
        for update_id, i in enumerate(rng.permutation(len(rows)))
    ]
    return _table(updates + updates[::7], UPDATE_FIELDS + READING_FIELDS)


def _store(rng):
    rows, predictions = [], []
    replica_counts = {
        "forest": 1,
        "Forest": 1,
        "gbm_leaf": 3,
        "linear": 1,
        "label": 1,
        "o'dd/é x": 2,
    }
    for row_id, reading in enumerate(readings(rng, range(300, 380), range(2018, 2023))):
        row_kind = {6: "eval", 7: "pseudo"}.get(reading[0] % 8, "train")
        fold = {"train": reading[0] % 5, "pseudo": -1, "eval": None}[row_kind]
        for model, n_replicas in replica_counts.items():
            for replica in range(n_replicas):
                for holdout_fold in range(5) if row_kind == "eval" else [fold]:
                    light = (
                        reading[2]
                        if reading[2] is not None and abs(reading[2]) < inf
                        else -30
                    )
                    prediction = 2 + light / 12 + rng.normal(0, 0.1 * len(model))
                    prediction = (
                        prediction
                        if rng.random() > 0.05
                        else [None, nan, inf][row_id % 3]
                    )
                    predictions += [
                        (row_id, model, replica, holdout_fold, prediction)
                    ] * rng.choice([0, 1, 2], p=[0.05, 0.9, 0.05])
        fold = {0: None, 1: 7, 2: -1}.get(row_id % 50, fold)
        rows.append((row_id, "other" if row_id == 5 else row_kind, fold, *reading))
    rows.append((9_000, "eval", None, None, None, None, None, None))
    predictions += [(9_999, "stray", 0, 0, 1.0), (3, "silent", 0, 0, nan)]
    fold_field = ("fold", pa.int32())
    model_field = ("model", pa.string())
    return (
        _table(
            rows,
            [*ROW_ID_FIELDS, ("row_kind", pa.string()), fold_field, *READING_FIELDS],
        ),
        _table(
            predictions,
            [
                *ROW_ID_FIELDS,
                model_field,
                ("replica", pa.int32()),
                fold_field,
                ("prediction", pa.float64()),
            ],
        ),
    )


def build_tables():
    """Build all test tables, keyed by table name."""
    rng = np.random.default_rng(7)
    train_rows = readings(rng, range(-10, 45), n_hot=600) + EDGE_CASE_READINGS
    eval_rows = readings(rng, range(43, 70), n_hot=150) + EDGE_CASE_READINGS[:4]
    stored_rows, stored_predictions = _store(rng)
    return {
        "light_train": _table(
            _assign_sparse_ids(rng, train_rows), ROW_ID_FIELDS + READING_FIELDS
        ),
        "light_eval": _table(
            _assign_sparse_ids(rng, eval_rows), ROW_ID_FIELDS + READING_FIELDS[:-1]
        ),
        "light_csv_lines": _build_csv_lines_table(rng),
        "light_updates": _build_updates_table(rng),
        "stored_rows": stored_rows,
        "stored_predictions": stored_predictions,
    }


def write(data_dir, tables):
    """Write ``tables`` to ``data_dir`` as Parquet files and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
