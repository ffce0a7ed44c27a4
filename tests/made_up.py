"""Synthetic test data, much of it deliberately malformed. Contains no real data."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from stationcast.models.forest import Forest, Node
from stationcast.schema import EXPORT_HEADERS, FEATURES, MEASUREMENTS, REQUEST_DOMAINS

NAN, INF = math.nan, math.inf
START = datetime(2024, 2, 20, tzinfo=UTC)
HEADER = ";".join(EXPORT_HEADERS.values())

EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, -9999.0, -0.0)
EDGE_CASE_CELLS = (
    *(
        "",
        "  ",
        "NaN",
        " NaN ",
        "nan",
        "Infinity",
        "1.013,2",
        "1d",
        "1e999",
        ",",
        "12,3,4",
        "25\t",
    ),
    *(
        "falha",
        "23°",
        "-9999",
        "-9999,0",
        ",2",
        " 1e3",
        "+7,",
        "-0",
        "9" * 400,
        "x" * 3000,
    ),
)
EDGE_CASE_TIMES = (
    *(
        ("2024/02/30", "0300 UTC"),
        ("2024/03/01", "2400 UTC"),
        ("2024/03/01", "0300 utc"),
    ),
    *(("2024-03-01", "0300 UTC"), ("2024/3/1", "0300 UTC"), ("0000/01/01", "0000 UTC")),
    *(
        ("", "03:00"),
        ("2024-03-01", ""),
        (" 2024-02-29 ", " 23:59 "),
        ("1969/12/31", "2330 UTC"),
    ),
)

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_NODE_TYPES = (pa.int32(), pa.int32(), _TEXT, _NUMBER, _ID, _NUMBER, _NUMBER)
_NODE = pa.struct(zip(Node._fields, _NODE_TYPES))
_COLUMNS = {
    "stations": dict(
        station_id=_ID, station_code=_TEXT, station_name=_TEXT, region_code=_TEXT
    ),
    "observations": dict(
        obs_id=_ID,
        station_id=_ID,
        obs_ts=_TIME,
        received_at=_TIME,
        **dict.fromkeys(MEASUREMENTS, _NUMBER),
        hour_utc=pa.int32(),
        month_utc=pa.int32(),
    ),
    "export_files": dict(
        export_id=_ID,
        station_id=_ID,
        file_name=_TEXT,
        received_at=_TIME,
        file_bytes=pa.binary(),
    ),
    "feed_readings": dict(
        reading_id=_ID,
        station_id=_ID,
        received_at=_TIME,
        **{f"{name}_text": _TEXT for name in EXPORT_HEADERS},
    ),
    "requests": dict(
        request_id=_ID,
        station_id=_ID,
        requested_at=_TIME,
        **dict.fromkeys(FEATURES, _NUMBER),
    ),
    "holdout_scores": dict(
        example_id=_ID,
        run_id=_ID,
        station_id=_ID,
        obs_ts=_TIME,
        temperature=_NUMBER,
        prediction=_NUMBER,
    ),
    "saved_forests": dict(model_id=_ID, deployed_at=_TIME, nodes=pa.list_(_NODE)),
}


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `START`."""
    return START + timedelta(hours=hours)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_COLUMNS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(_COLUMNS[table_name].items())), path
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to `folder` and return its path. Omitted tables are written empty."""
    for name in _COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_pandas_table(tables_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into a pandas DataFrame for brute-force checks."""
    return pd.read_parquet(f"{tables_dir}/{table_name}.parquet")


def make_export_bytes(
    *lines: str, header: str = HEADER, altitude: str = "11,3", end: str = "\n"
) -> bytes:
    """Build a Latin-1 export file with a preamble, a header and the given data lines."""
    site_lines = ["LATITUDE:;-8,05", "LONGITUDE:;-34,95", f"ALTITUDE:;{altitude}"]
    preamble = [
        "REGIÃO:;RA",
        "POSTO:;VALE",
        "CÓDIGO:;K1",
        *site_lines,
        "COLETOR:;M1",
        "FUSO:;UTC",
    ]
    return end.join([*preamble, header, *lines]).encode("latin-1")


def make_observation(
    obs_id: int, station_id: int, hours: float, temperature: float, late: float = 0
) -> tuple:
    """Build an observation row with mild weather, received `late` hours after its event time."""
    obs_ts = at_hour(hours)
    weather = (temperature, 0.0, 1000.0, 60.0)
    return (
        obs_id,
        station_id,
        obs_ts,
        at_hour(hours + late),
        *weather,
        obs_ts.hour,
        obs_ts.month,
    )


def make_constant_forest(value: float, model_id: int = 1) -> Forest:
    """Build a single-leaf forest that always predicts `value`."""
    return Forest.from_nodes([(0, 1, None, None, 10, value, 1.0)], model_id)


def make_random_forest(seed: int, trees: int = 3, max_depth: int = 7) -> Forest:
    """Build a forest of unbalanced, non-consecutively numbered trees; the last is a single leaf."""
    rng = random.Random(seed)
    nodes = []
    pending = [(3 * tree, 1) for tree in range(trees)]
    while pending:
        tree_no, node_no = pending.pop()
        split = (None, None)
        can_split = tree_no < 3 * (trees - 1) and node_no < 2**max_depth
        if can_split and (node_no < 4 or rng.random() < 0.6):
            feature = rng.choice(FEATURES)
            split = (feature, float(rng.randint(*REQUEST_DOMAINS[feature][:2])))
            pending += [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]
        statistics = (rng.randint(1, 500), rng.uniform(10, 35), rng.uniform(0, 9))
        nodes.append((tree_no, node_no, *split, *statistics))
    return Forest.from_nodes(nodes, seed)


def make_saved_forest_row(forest: Forest, deployed_at: datetime = START) -> tuple:
    """Convert a forest to a `saved_forests` row with its nodes in reverse order."""
    return (forest.model_id, deployed_at, forest.nodes()[::-1])


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write small versions of all tables with missing data, ties, duplicates and invalid values.

    The data is skewed: station 1 accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    deployment_times = {
        5: at_hour(100),
        9: at_hour(500),
        2: at_hour(900),
        4: at_hour(900),
    }
    return write_tables(
        folder,
        stations=[
            (n, f"K{n}", None, rng.choice(["RA", "ra", "unknown", None]))
            for n in range(1, 6)
        ],
        observations=_make_edge_case_observations(rng),
        export_files=_make_edge_case_exports(rng),
        feed_readings=_with_duplicates(
            rng, [_make_edge_case_reading(rng, i) for i in range(700)]
        ),
        requests=_with_duplicates(
            rng, [_make_edge_case_request(rng, i) for i in range(500)]
        ),
        holdout_scores=_make_edge_case_scores(rng),
        saved_forests=[
            make_saved_forest_row(make_random_forest(model_id), ts)
            for model_id, ts in deployment_times.items()
        ],
    )


def _station(rng: random.Random) -> int:
    return rng.choice([1, 1, 2, 3, -4, 2**40])


def _random_weather(rng: random.Random) -> list[float]:
    rain = rng.choice([0, 0, 0, 0.2, 7.5])
    return [
        rng.randint(-20, 70) / 2,
        rain,
        rng.randint(8900, 10400) / 10,
        rng.randint(20, 104),
    ]


def _inject_edge_cases(
    rng: random.Random, values: list, edge_cases: tuple, rate: float = 0.05
) -> list:
    return [
        rng.choice(edge_cases) if rng.random() < rate else value for value in values
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 50
    return rng.sample(rows, len(rows))


def _make_edge_case_observations(rng: random.Random) -> list[tuple]:
    pre_epoch_hour = -START.timestamp() / 3600 - 30
    series = [
        (1, 0, 1300),
        (2, 0, 1100),
        (3, 200, 400),
        (-4, pre_epoch_hour, 60),
        (2**40, 5, 1),
    ]
    rows = []
    for station_id, start_hour, length in series:
        temperature, gap_hours = 20.0, 0
        for step in range(length):
            gap_hours = (
                rng.choice([1, 2, 6, 7, 30])
                if rng.random() < 0.03
                else max(gap_hours - 1, 0)
            )
            temperature = temperature if rng.random() < 0.6 else _random_weather(rng)[0]
            for _ in range(0 if gap_hours else rng.choice([1, 1, 1, 1, 2, 3])):
                ts = at_hour(start_hour + step + rng.choice([0, 0, 0, 0.5, 0.9999]))
                measurements = _inject_edge_cases(
                    rng,
                    [temperature, *_random_weather(rng)[1:]],
                    EDGE_CASE_NUMBERS,
                    0.03,
                )
                obs_ts, *calendar_fields = _inject_edge_cases(
                    rng, [ts, ts.hour, ts.month], (None,), 0.01
                )
                received_at = at_hour(step + rng.choice([1, 1, 900]))
                rows.append(
                    (station_id, obs_ts, received_at, *measurements, *calendar_fields)
                )
    ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return rng.sample([(obs_id, *row) for obs_id, row in zip(ids, rows)], len(rows))


def _make_edge_case_cells(rng: random.Random, hours: int) -> list[str]:
    formats = rng.choice([("%Y/%m/%d", "%H%M UTC"), ("%Y-%m-%d", "%H:%M")])
    [time_cells] = _inject_edge_cases(
        rng,
        [tuple(at_hour(hours).strftime(fmt) for fmt in formats)],
        EDGE_CASE_TIMES,
        0.1,
    )
    numeric_cells = [
        str(value).replace(".", rng.choice(",,.")) for value in _random_weather(rng)
    ]
    return [*time_cells, *_inject_edge_cases(rng, numeric_cells, EDGE_CASE_CELLS, 0.08)]


def _make_edge_case_reading(rng: random.Random, reading_id: int) -> tuple:
    hours = rng.randrange(150)
    cells = _inject_edge_cases(
        rng, _make_edge_case_cells(rng, hours), (None, "２５", "25\n"), 0.01
    )
    return (
        reading_id,
        _station(rng),
        at_hour(hours + rng.choice([0, 1, 1, 24, 24.01])),
        *cells,
    )


def _make_edge_case_request(rng: random.Random, request_id: int) -> tuple:
    calendar_fields = [
        rng.choice([0, 12, 12.7, 23, 24, -0.5, 1e300]),
        rng.choice([1, 6, 6.5, 12, 13]),
    ]
    features = _inject_edge_cases(
        rng, [*_random_weather(rng)[1:], *calendar_fields], EDGE_CASE_NUMBERS
    )
    station_id = rng.choice([None, 77, _station(rng), _station(rng)])
    return (
        request_id,
        station_id,
        at_hour(rng.choice([100, 900, rng.uniform(0, 1300)])),
        *features,
    )


def _make_edge_case_scores(rng: random.Random) -> list[tuple]:
    rows = [(n, 7, 1, at_hour(n), 21.0, 19.0) for n in range(25)]
    rows += [(0, 8, 2, None, 20.0, 19.5), (0, 9, 2, at_hour(0), NAN, 19.5)]
    for example_id in range(900):
        [obs_ts] = _inject_edge_cases(
            rng, [at_hour(rng.randrange(1300) + rng.choice([0, 0.5]))], (None,)
        )
        station_id = _station(rng)
        actual = _random_weather(rng)[0]
        for run_id in rng.sample(range(1, 5), rng.randint(1, 4)):
            predicted = rng.choice(
                [15.0, 15.0, round(actual + rng.gauss(0, 2), run_id - 1)]
            )
            pair = _inject_edge_cases(rng, [actual, predicted], EDGE_CASE_NUMBERS)
            rows.append((example_id, run_id, station_id, obs_ts, *pair))
    return rows


def _make_edge_case_exports(rng: random.Random) -> list[tuple]:
    valid_line = "2024/03/01;0300 UTC;25,4;,2;1012,7;78"
    valid_export = make_export_bytes(valid_line)
    fixed_cases = [
        valid_export,
        b"",
        b"\n" * 12,
        valid_export[:60],
        valid_export.partition(b"\n")[2],
        valid_export.decode("latin-1").encode("utf-8"),
        make_export_bytes(valid_line, header=HEADER.replace("Data", "data")),
        make_export_bytes(),
        make_export_bytes(valid_line, valid_line.replace("25,4", "26"), end="\r\n"),
        make_export_bytes(""),
    ]
    rows = [
        (9, "fixed.csv", at_hour(i), content) for i, content in enumerate(fixed_cases)
    ]
    for _ in range(60):
        names = [*EXPORT_HEADERS.values(), "NOTA", "BATERIA (V)", "", "NOTA"]
        column_order = rng.sample(range(len(names)), rng.choice([10, 10, 10, 9]))
        header = ";".join(
            rng.choice(["", " ", "\t\xa0"]) + names[i] for i in column_order
        )
        lines = [header, "", " ", "only;two"]
        for hours in rng.choices(range(12), k=10):
            # Seed most rows by hour so that some values stay unchanged across export revisions.
            cell_rng = random.Random(rng.choice([hours, hours, -1]))
            cells = [*_make_edge_case_cells(cell_rng, hours), 'a"b', "12,6", "", "3"]
            lines.append(
                ";".join(cells[i] for i in column_order) + rng.choice(["", ";"])
            )
        content = make_export_bytes(
            *rng.sample(lines, len(lines)),
            header=header,
            altitude=rng.choice(["11,3", "11.30", "11,3", "40", "high"]),
            end=rng.choice(["\n", "\r\n"]),
        )
        file_name = rng.choice(["a.csv", "A.csv", "_b é/c*?.csv"])
        rows.append((_station(rng), file_name, at_hour(rng.randrange(8)), content))
    ids = rng.sample(range(-5, 50_000), len(rows))
    return [(export_id, *row) for export_id, row in zip(ids, rows)]
