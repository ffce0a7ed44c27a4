"""Test export and feed jobs on valid and malformed synthetic rows against hand-computed results."""

import codecs
from datetime import date
from functools import partial

import pandas as pd

from stationcast.plans import exports, feed
from stationcast.schema import EXPORT_HEADERS
from tests.made_up import HEADER, NAN, at_hour, make_export_bytes, make_observation

ALL_EXPORT_COLUMNS = "date,time,temperature,precipitation,pressure,humidity"


def line(hour, temperature="20", minute="00"):
    return f"2024/02/20;{hour:02}{minute} UTC;{temperature};0;1000;60"


def make_deliveries(*contents):
    return [
        (n, 1, "a.csv", at_hour(n), content) for n, content in enumerate(contents, 1)
    ]


def make_reading(reading_id, station_id, received_hour, hour, *cells):
    return (
        reading_id,
        station_id,
        at_hour(received_hour),
        "2024/02/20",
        f"{hour:02}00 UTC",
        *cells,
    )


def test_load_report_includes_line_counts_for_unloadable_files(example):
    example.given(
        export_files=make_deliveries(
            make_export_bytes(
                line(5), "", line(5), line(9, "x"), line(2, "-9999"), " "
            ),
            make_export_bytes(
                line(1), header=HEADER.replace("Data", "DATA").replace("(mB)", "")
            ),
            make_export_bytes(),
            b"cut short",
        )
    ).expect(
        exports.export_load_report,
        (1, 1, True, "", 5, 3, at_hour(2), at_hour(5)),
        (2, 1, False, "date,pressure", 1, 0, None, None),
        (3, 1, True, "", 0, 0, None, None),
        (4, 1, False, ALL_EXPORT_COLUMNS, 0, 0, None, None),
    )


def test_rejected_lines_keep_source_line_numbers(example):
    lines = [
        line(1, "-9999"),
        "",
        line(24),
        line(2, " "),
        "2024/02/20;0300 UTC;20;0",
        HEADER,
    ]
    example.given(
        export_files=make_deliveries(
            make_export_bytes(*lines, end="\r\n"), make_export_bytes("junk", header="x")
        )
    ).expect(
        exports.export_rejected_lines,
        (1, 12, "time", lines[2]),
        (1, 13, "temperature", lines[3]),
        (1, 14, "pressure,humidity", lines[4]),
        (1, 15, "time,temperature,precipitation,pressure,humidity", HEADER),
    )


def test_column_profile_uses_first_occurrence_of_duplicate_header(example):
    first = make_export_bytes(
        f"{line(1, '-9999')}; ;7", line(2, "1,5"), header=f"{HEADER};NOTA;NOTA;"
    )
    second = make_export_bytes(f"-2;{line(3, 'x')}", header=f" NOTA\t;{HEADER}")
    date_name, time_name, temperature, precipitation, pressure, humidity = (
        EXPORT_HEADERS.values()
    )
    example.given(
        export_files=make_deliveries(
            first, second, make_export_bytes("5", header="NOTA")
        )
    ).expect(
        exports.export_column_profile,
        (date_name, 2, 2, 3, 0, 0, 0, None, None),
        (time_name, 2, 2, 3, 0, 0, 0, None, None),
        (temperature, 2, 2, 3, 0, 1, 1, 1.5, 1.5),
        (precipitation, 2, 2, 3, 0, 0, 3, 0.0, 0.0),
        (pressure, 2, 2, 3, 0, 0, 3, 1000.0, 1000.0),
        (humidity, 2, 2, 3, 0, 0, 3, 60.0, 60.0),
        ("NOTA", 2, 2, 3, 2, 0, 1, -2.0, -2.0),
    )


def test_revisions_skip_unloadable_files_and_break_ties_by_id(example):
    old = make_export_bytes(line(1), line(2), line(3), line(4))
    reformatted = "2024-02-20;02:00;20,0;0;1e3;60"
    new = make_export_bytes(
        reformatted, reformatted, line(3, "21"), line(4), line(4, "22"), line(5)
    )
    example.given(
        export_files=[
            (9, 1, "a.csv", at_hour(0), old),
            (2, 1, "a.csv", at_hour(1), b"cut short"),
            (4, 1, "a.csv", at_hour(2), new),
            (3, 1, "a.csv", at_hour(2), new),
            (5, 1, "A.csv", at_hour(3), old),
        ]
    ).expect(exports.export_revisions, (3, 9, 1, 1, 1, 2, 1), (4, 3, 1, 0, 0, 0, 4))


def test_reverting_to_previous_site_creates_new_version(example):
    altitudes = {
        1: (0, "11,3"),
        2: (1, "high"),
        3: (2, "11.30"),
        5: (3, "11,3"),
        4: (3, "40"),
    }
    example.given(
        export_files=[
            (export_id, 1, "a.csv", at_hour(hour), make_export_bytes(altitude=altitude))
            for export_id, (hour, altitude) in altitudes.items()
        ]
    ).expect(
        exports.station_site_history,
        (1, 1, -8.05, -34.95, 11.3, at_hour(0), at_hour(3), 2),
        (1, 2, -8.05, -34.95, 40.0, at_hour(3), at_hour(3), 1),
        (1, 3, -8.05, -34.95, 11.3, at_hour(3), None, 1),
    )


def test_detects_format_from_file_content(example, tmp_path):
    day_first = [
        "20/02/2024;03:00;10;0;1000;60",
        "20/02/2024;04:00;x;0;1000;60",
        line(9),
    ]
    renamed_header = HEADER.replace("Data", "DATA").replace("Hora UTC", "HORA (UTC)")
    example.given(
        export_files=make_deliveries(
            make_export_bytes(line(1, "10"), line(2, "-9999"), *day_first[:2]),
            codecs.BOM_UTF8 + "\r\n".join([renamed_header, "", *day_first]).encode(),
            b"\n" + make_export_bytes(line(1, "")),
            make_export_bytes(line(24)),
            b"plain text",
        )
    ).expect(
        partial(exports.detect_export_formats, output_dir=f"{tmp_path}/out"),
        (1, "ISO-8859-1", 9, "yyyy/MM/dd HHmm UTC", 2, at_hour(1), at_hour(2), -4994.5),
        (2, "UTF-8", 1, "dd/MM/yyyy HH:mm", 1, at_hour(3), at_hour(3), 10.0),
        (3, "ISO-8859-1", 10, "yyyy/MM/dd HHmm UTC", 0, None, None, None),
        (4, "ISO-8859-1", 9, None, 0, None, None, None),
        (5, "ISO-8859-1", None, None, 0, None, None, None),
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "observations").hour_utc) == [
        1,
        2,
        3,
    ]
    no_data_files = pd.read_parquet(tmp_path / "out" / "barren_files")
    assert (sorted(no_data_files.export_id), no_data_files.reason.nunique()) == (
        [3, 4, 5],
        3,
    )


def test_reconciliation_uses_last_complete_line_of_latest_delivery(example, tmp_path):
    first = make_export_bytes(line(0), line(1, "99"), line(2, "99"))
    second = make_export_bytes(
        line(1, "20,0"), line(1, ""), line(2, "99", "30"), line(2, "23")
    )
    archived = [make_observation(n, 1, n, 20.0) for n in (1, 2, 3, 240)] + [
        make_observation(0, 1, 0, NAN)
    ]
    example.given(
        export_files=make_deliveries(first, second), observations=archived
    ).expect(
        partial(exports.reconcile_exports_with_archive, output_dir=f"{tmp_path}/out"),
        (1, date(2024, 2, 1), 1, 1, 1, 1, 1.5, 3.0),
        (1, date(2024, 3, 1), 0, 1, 0, 0, None, None),
    )
    assert pd.read_parquet(tmp_path / "out" / "backfill").obs_hour.dt.hour.tolist() == [
        0
    ]
    [mismatch] = pd.read_parquet(tmp_path / "out" / "differing").itertuples()
    assert (mismatch.export["temperature"], mismatch.archive["temperature"]) == (23, 20)


def test_unconvertible_cells_are_trimmed_and_counted_once_per_reading(example):
    duplicate = make_reading(1, 1, 5, 0, " falha ", "NaN", "nan", "  ")
    example.given(
        feed_readings=[
            duplicate,
            duplicate,
            make_reading(2, 2, 3, 99, "falha", None, "1e3", "1.013,2"),
            make_reading(3, 2, 9, 0, "falha", "-9999", "1000", "falha"),
        ]
    ).expect(
        feed.unconvertible_cells,
        ("temperature", "falha", 3, 2, at_hour(3), at_hour(9)),
        ("pressure", "nan", 1, 1, at_hour(5), at_hour(5)),
        ("humidity", "1.013,2", 1, 1, at_hour(3), at_hour(3)),
        ("humidity", "falha", 1, 1, at_hour(9), at_hour(9)),
    )


def test_upsert_prefers_feed_on_tie_and_ignores_stale_readings(example):
    valid_cells = ("0", "1000", "60")
    example.given(
        observations=[make_observation(n, 1, n, 20.0, late=5) for n in (0, 1, 2)],
        feed_readings=[
            make_reading(1, 1, 5, 0, "21", *valid_cells),
            make_reading(2, 1, 5.5, 1, "22", *valid_cells),
            make_reading(3, 1, 99, 2, "junk", *valid_cells),
            make_reading(5, 1, 4, 3, "25", *valid_cells),
            make_reading(4, 1, 4, 3, "24", *valid_cells),
        ],
    ).expect(
        feed.upsert_feed_into_archive,
        (1, at_hour(0), 21.0, 0.0, 1000.0, 60.0, at_hour(5), "updated"),
        (1, at_hour(1), 20.0, 0.0, 1000.0, 60.0, at_hour(6), "kept"),
        (1, at_hour(2), 20.0, 0.0, 1000.0, 60.0, at_hour(7), "kept"),
        (1, at_hour(3), 25.0, 0.0, 1000.0, 60.0, at_hour(4), "inserted"),
    )


def test_upsert_handles_duplicates_empty_tables_and_null_station_ids(example):
    example.given().expect(feed.upsert_feed_into_archive)
    # These synthetic rows are intentionally malformed.
    payload = (at_hour(5), "2024/02/20", "0000 UTC", "21", "0", "1000", "60")
    example.given(
        observations=[
            *[make_observation(1, 1, 0, 20.0)] * 2,
            make_observation(2, None, 0, 20.0),
        ],
        feed_readings=[
            (1, 1, *payload),
            (1, 1, *payload),
            (2, None, *payload),
            (3, 1, at_hour(9), *[None] * 6),
        ],
    ).expect(
        feed.upsert_feed_into_archive,
        (1, at_hour(0), 21.0, 0.0, 1000.0, 60.0, at_hour(5), "updated"),
        (None, at_hour(0), 20.0, 0.0, 1000.0, 60.0, at_hour(0), "kept"),
        (None, at_hour(0), 21.0, 0.0, 1000.0, 60.0, at_hour(5), "inserted"),
    )
