"""Helpers for building small test tables. All rows, including malformed ones, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2026, 3, 2, tzinfo=UTC)
DIGIT_CSV_HEADER = "label," + ",".join(f"p{pixel}" for pixel in range(784))

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "time": pa.timestamp("us", "UTC"),
    "doubles": pa.list_(pa.float64()),
    "floats": pa.list_(pa.float32()),
    "longs": pa.list_(pa.int64()),
}
_DIGIT_SCHEMA = (
    "image_id long, writer_id long, scanned_at time, label int, "
    + ", ".join(f"p{pixel} int" for pixel in range(784))
)
_SURVIVAL_SCHEMA = (
    "subject_id long, cohort_id long, label double, censor double, features doubles"
)
_TABLE_SCHEMAS = {
    "digit_train": _DIGIT_SCHEMA,
    "digit_test": _DIGIT_SCHEMA,
    "digit_lines": "line_id long, file_name string, line_no int, line string",
    "score_log": "score_id long, model_id long, image_id long, label int, prediction double, "
    "probability doubles, scored_at time",
    "point_lines": "line_id long, source_id long, line string",
    "point_readings": "point_id long, source_id long, x double, y double, seen_at time",
    "lifetimes": _SURVIVAL_SCHEMA,
    "lifetime_updates": f"update_id long, {_SURVIVAL_SCHEMA}, reported_at time",
    "embeddings": "vec_id long, embedding floats, label int",
    "orders": "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate time, "
    "o_orderpriority string",
    "model_labels": "model_id long, label_index int, label_text string",
    "model_trees": "model_id long, tree_no int, node_no int, pixel int, threshold double, "
    "left_no int, right_no int, class_counts longs",
    "model_units": "model_id long, layer_no int, unit_no int, bias double, weights doubles",
    "model_centers": "model_id long, center_no int, x double, y double",
}


def to_arrow_table(name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table using the named table's schema."""
    fields = (column.split() for column in _TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write each list of tuples to ``<name>.parquet`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def image(
    image_id: int, label: int | None, pixels: dict, writer_id: int | None = None
) -> tuple:
    """Build a digit table row. Pixels not set in ``pixels`` default to zero."""
    return (
        image_id,
        writer_id,
        BASE_TIMESTAMP,
        label,
        *(pixels.get(pixel, 0) for pixel in range(784)),
    )


def make_digit_csv_line(label: str, pixels: dict | None = None) -> str:
    """Build a digit CSV line. Pixels not set in ``pixels`` default to zero."""
    return ",".join(
        [label, *(str((pixels or {}).get(pixel, 0)) for pixel in range(784))]
    )


def make_model_tables() -> dict[str, list[tuple]]:
    """Build small model tables with ties, non-contiguous indices and unsorted rows."""
    rng = random.Random(1)
    labels_by_model = {
        1: ["7", "10", "2"],
        2: ["2", "7", "0"],
        3: ["0", "2", "7"],
        5: ["2", "2", "7"],
    }
    labels = [
        (model_id, *pair)
        for model_id, texts in labels_by_model.items()
        for pair in enumerate(texts)
    ]
    units = [
        (
            3,
            layer_no,
            unit_no,
            rng.gauss(0, 1),
            [rng.gauss(0, 2) for _ in range(num_inputs)],
        )
        for layer_no, width, num_inputs in [(9, 3, 4), (2, 5, 784), (4, 4, 5)]
        for unit_no in reversed(range(width))
    ]
    return {
        "model_labels": [*labels, (4, 0, "2"), (4, 2, "7"), (4, 5, "0"), (6, 0, "3")],
        "model_trees": [
            (1, 0, 0, -1, 0.0, -1, -1, [4, 4, 1]),
            (2, 7, 9, -1, 0.0, -1, -1, [0, 1, 2]),
            (2, 7, 0, 783, 127.25, 4, 9, [3, 4, 2]),
            (2, 7, 4, 0, -0.04, 2, 1, [3, 3, 0]),
            (2, 7, 2, -1, 0.0, -1, -1, [2, 1, 0]),
            (2, 7, 1, -1, 0.0, -1, -1, [1, 2, 0]),
            (2, 3, 0, 1, 128.0, 1, 2, [2, 1, 5]),
            (2, 3, 1, -1, 0.0, -1, -1, [2, 1, 0]),
            (2, 3, 2, -1, 0.0, -1, -1, [0, 0, 5]),
        ],
        "model_units": [*units, (2, 1, 0, 0.0, [1.0])],
        "model_centers": [
            (8, 9, 4.0, 0.0),
            (8, 2, 0.0, 0.0),
            (8, 5, 4.0, 0.0),
            (8, 3, 2.0, 6.0),
            (8, 11, 1e6, -1e6),
            (8, 12, -50.0, 50.0),
            (7, 0, 1.0, 1e-05),
        ],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build data tables with frequent nulls, duplicates, ties and out-of-range values."""
    rng = random.Random(2)
    return {
        "digit_train": _make_image_rows(rng, range(-5, 75)),
        "digit_test": _make_image_rows(rng, range(60, 120)),
        "digit_lines": _make_digit_line_rows(),
        "score_log": _add_skewed_duplicates(rng, _make_score_rows(rng)),
        "point_lines": _make_point_line_rows(rng),
        "point_readings": _add_skewed_duplicates(rng, _make_reading_rows(rng)),
        "lifetimes": [
            (subject_id, *_random_survival_record(rng)) for subject_id in range(400)
        ],
        "lifetime_updates": _add_skewed_duplicates(
            rng, _make_survival_update_rows(rng)
        ),
        "embeddings": _make_embedding_rows(rng),
        "orders": _make_order_rows(rng),
    }


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of rows, repeat one row to fill a third of the result, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 5)
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp at or within microseconds of a day or six-hour boundary, or None."""
    if rng.random() < 0.1:
        return None
    return BASE_TIMESTAMP + timedelta(
        hours=6 * rng.randrange(12), microseconds=rng.choice([-1, 0, 7])
    )


def _make_image_rows(rng: random.Random, ids: range) -> list[tuple]:
    values = [0, 0, -1, 127, 128, 255, 999, 2**31 - 1] * 4 + [None]
    return [
        image(
            image_id,
            rng.choice([0, 0, 2, 2, 7, 7, 10, -1, None]),
            (
                {pixel: rng.choice(values) for pixel in (0, 1, 2, 400, 783)}
                if image_id % 9
                else {}
            ),
            rng.choice([1, 1, 2, 2**60 + 1, None]),
        )
        for image_id in ids
    ]


def _make_digit_line_rows() -> list[tuple]:
    fields = [
        "",
        " 12 ",
        "007",
        "0007",
        "255",
        "256",
        "300",
        "-1",
        "+5",
        "1.0",
        "1e2",
        "x",
        "\t5",
    ]
    fields += ["5\n", "\N{ARABIC-INDIC DIGIT THREE}", "1 2", "\N{NO-BREAK SPACE}1"]
    scan_lines = [
        None,
        DIGIT_CSV_HEADER,
        DIGIT_CSV_HEADER,
        " label ,1",
        "Label" + DIGIT_CSV_HEADER[5:],
        "",
        "   ",
        "\t",
        "3,1,2",
    ]
    scan_lines += [
        make_digit_csv_line(label)
        for label in ["", " 7 ", "7", "7", "10", "seven", "7\n", "label"]
    ]
    scan_lines += [
        make_digit_csv_line("2", {pixel: field})
        for field in fields
        for pixel in (1, 783)
    ]
    scan_lines += [
        make_digit_csv_line("2") + ",",
        make_digit_csv_line("2") * 30,
        make_digit_csv_line("2").replace(",", ";"),
    ]
    files = {
        "scans.csv": scan_lines,
        "types.csv": [
            " a ,B,c,d,e,f,,h,a",
            "2147483647,2147483648,9223372036854775808,1.,NaN,,+0,1e999,00000000000000000000007",
            "-2147483648,-9223372036854775808,1,.5e-3,1, ,-0,1,1d",
            "too,short",
        ],
        "one_column.csv": ["1", "1", "", " 2"],
        "header_only.csv": ["x,y"],
        "no_header.csv": [None],
    }
    lines = [
        (name, line_no, line)
        for name, texts in files.items()
        for line_no, line in enumerate(texts, 1)
    ]
    lines += [("tied.csv", 1, "first"), ("tied.csv", 1, "second")]
    return [(line_id, *line) for line_id, line in enumerate(lines)][::-1]


def _make_score_rows(rng: random.Random) -> list[tuple]:
    def random_probabilities() -> list | None:
        entries = [
            rng.choice([0.0, -0.0, 0.1, 0.3, 0.3, 0.7, 0.9, 1.0]) for _ in range(3)
        ]
        invalid_vectors = [None, [], entries[:2], [*entries, 0.0]]
        invalid_vectors += [
            [bad_value, *entries[1:]] for bad_value in (NAN, None, 1.5, -0.1)
        ]
        return entries if rng.random() < 0.8 else rng.choice(invalid_vectors)

    predictions = [0.0, 1.0, 2.0] * 8 + [-0.0, 5.0, 0.5, -1.0, 1e30, NAN, INF, None]
    return [
        (
            score_id,
            rng.choice([1, 1, 1, 2, 3, 4, 5, 99]),
            rng.choice([*range(-3, 90), 2**62 + 1, 2**62 + 2]),
            rng.choice([0, 2, 2, 7, 7, 10, 99, None]),
            rng.choice(predictions),
            random_probabilities(),
            _random_timestamp(rng),
        )
        for score_id in range(2**60, 2**60 + 900)
    ]


def _make_point_line_rows(rng: random.Random) -> list[tuple]:
    lines = ["1,2", "1,2,", "1,2,,,", "1,2, ", " 3 ,\t4\t", "+.5,-5.", "1e2,1E-2"]
    lines += ["2,0", "-0,0", "7"]
    lines += [
        None,
        "",
        " ",
        ",",
        ",1,2",
        "1,,2",
        "1;2",
        "1 2,3",
        ".,1",
        "1e,2",
        "1.2.3,4",
        "--1,2",
    ]
    lines += [
        "NaN,1",
        "Infinity,1",
        "1e999,1",
        "1e-999,1",
        "1d,2",
        "0x1,2",
        '"1",2',
        "1_0,2",
    ]
    lines += [
        "1,2\n",
        "1,2\n3,4",
        "1,2\r",
        "\N{BYTE ORDER MARK}1,2",
        "\N{MINUS SIGN}1,2",
    ]
    lines += [
        "\N{FULLWIDTH DIGIT ONE},2",
        "1,2,3",
        ",".join(["1.5"] * 20_000),
        "1" * 50_000 + "x",
    ]
    rows = [(rng.choice([1, 2, 2**60 + 1, None]), line) for line in lines * 2]
    return [
        (line_id, *row) for line_id, row in enumerate([*rows, (3, "0,6"), (4, "words")])
    ]


def _make_reading_rows(rng: random.Random) -> list[tuple]:
    values = [float(value) for value in range(-2, 9)] * 4 + [NAN, INF, -INF, None]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice(values),
            rng.choice(values),
            _random_timestamp(rng),
        )
        for _ in range(600)
    ]
    singleton_source_rows = [
        (4, 1.0, 1.0, BASE_TIMESTAMP),
        (5, -49.0, 50.0, BASE_TIMESTAMP - timedelta(days=30_000)),
    ]
    return [
        (point_id, *row) for point_id, row in enumerate(singleton_source_rows + rows)
    ]


def _random_survival_record(rng: random.Random) -> tuple:
    features = [rng.choice([0.0, -0.0, 0.5, 1.0]), rng.choice([-1.0, 0.0, 1.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        features[:1],
        [*features, 1.0],
        [NAN, 1.0],
        [1.0, None],
        [-INF, 1.0],
    ]
    return (
        rng.choice([1, 1, 1, 1, 2, 2, 2**60 + 1, None, rng.randrange(3, 40)]),
        rng.choice(
            [0.25, 0.5, 1.0, 1.5, 2.0, 4.0, 12.0] * 6 + [0.0, -1.0, NAN, INF, None]
        ),
        rng.choice([1.0, 1.0, 0.0] * 10 + [-0.0, 0.5, 2.0, NAN, None]),
        features if rng.random() < 0.9 else rng.choice(invalid_vectors),
    )


def _make_survival_update_rows(rng: random.Random) -> list[tuple]:
    subject_ids = [*range(350, 450), *[360] * 50, -1, 2**62 + 1, 2**62 + 2]
    return [
        (
            update_id,
            rng.choice(subject_ids),
            *_random_survival_record(rng),
            _random_timestamp(rng),
        )
        for update_id in range(-100, 400)
    ]


def _make_embedding_rows(rng: random.Random) -> list[tuple]:
    vectors = [
        [rng.gauss(mean, 0.3) for _ in range(64)]
        for mean in (0, 1, 2)
        for _ in range(8)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 65,
        *([bad_value] + [0.0] * 63 for bad_value in (NAN, INF, None)),
    ]
    return [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(invalid_vectors + vectors * 2)
    ]


def _make_order_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            order_key,
            rng.choice([*range(60), *[7] * 30, None]),
            rng.choice([5.0, 80.0, 1e6] * 8 + [0.0, -1.0, NAN, INF, None]),
            (timestamp := _random_timestamp(rng))
            and timestamp + timedelta(days=rng.randrange(40)),
            rng.choice(["1-URGENT", "1-urgent", "5-LOW", None]),
        )
        for order_key in range(400)
    ]
