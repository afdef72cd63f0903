"""Test the output of the map jobs and their behaviour when interrupted or rerun."""

from __future__ import annotations

import struct
import zlib
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from floorglow.jobs import maps
from floorglow.jobs.extracts import run_visit_extract
from floorglow.jobs.scope import InvalidScope, SiteSelection
from floorglow.operators.fields import DAILY_FIELD_KEYS
from floorglow.operators.surfaces import cells, summarise_surfaces
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.tables import (
    SENSOR_POSITIONS,
    merge_tables,
    format_extract_line,
    make_measurement,
    model,
    make_extract_line_rows,
    make_site,
)

FIRST_DAY = date(2025, 9, 29)
SECOND_DAY = date(2025, 9, 30)
INK, PAPER = 100, 101


def test_unmappable_fields_are_reported_without_blocking_other_maps(
    spark, make_tables, out
):
    unsuitable_model_site = make_site(4, places=SENSOR_POSITIONS[:2]) | dict(
        stored_models=[model(4, trend="1st"), model(4, "time", trend="1st")]
    )
    sites = merge_tables(
        make_site(1),
        make_site(2) | dict(outlines=[]),
        make_site(3) | dict(stored_models=[]),
        unsuitable_model_site,
    )
    maps.run_daily_maps(make_tables(**sites), out)
    skipped_counts = (
        spark.read.parquet(f"{out}/skipped")
        .groupBy("id_campaign", "reason")
        .count()
        .collect()
    )
    assert sorted(map(tuple, skipped_counts)) == [
        (2, "no_outline", 4),
        (3, "no_model", 4),
        (4, "unsuited_model", 4),
    ]
    assert Path(out, "surfaces/id_campaign=1/day=2025-09-29/metric=signal").is_dir()
    assert (
        cells(
            maps.read_surfaces(spark, f"{out}/surfaces"),
            DAILY_FIELD_KEYS,
            "colour_class",
        ).count()
        == 4 * 6400
    )


def test_rerun_overwrites_only_selected_maps_and_removes_those_without_data(
    spark, make_tables, out
):
    tables = make_tables(**merge_tables(make_site(1), make_site(2, "south")))
    maps.run_daily_maps(tables, out)
    files_before = list_data_files(f"{out}/surfaces")
    tables_without_lines = replace(
        tables, overrides={"extract_lines": tables["extract_lines"].limit(0)}
    )
    maps.run_daily_maps(
        tables_without_lines,
        out,
        "south",
        start=datetime(2025, 9, 29),
        end=datetime(2025, 9, 30),
    )
    overwritten_partitions = {
        path.parent.parent.relative_to(out)
        for path in files_before - list_data_files(out)
    }
    assert overwritten_partitions == {Path("surfaces/id_campaign=2/day=2025-09-29")}
    remaining_keys = (
        maps.read_surfaces(spark, f"{out}/surfaces")
        .select("id_campaign", "day")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, remaining_keys)) == [
        (1, FIRST_DAY),
        (1, SECOND_DAY),
        (2, SECOND_DAY),
    ]


@pytest.mark.parametrize("job", [maps.run_daily_maps, maps.run_map_pictures])
def test_period_ending_at_midnight_does_not_overwrite_next_day(make_tables, out, job):
    midnight_lines = make_extract_line_rows(
        1,
        [format_extract_line(make_measurement("S1-0", start=datetime(2025, 9, 30)))],
        first=1000,
    )
    tables = make_tables(
        **merge_tables(make_site(1), dict(extract_lines=midnight_lines))
    )
    job(tables, out, start=datetime(2025, 9, 30), end=datetime(2025, 10, 1))
    next_day_files = list_data_files(out)
    result_df = job(tables, out, start=datetime(2025, 9, 29), end=datetime(2025, 9, 30))
    assert {row.day for row in result_df.select("day").collect()} == {
        FIRST_DAY
    } and next_day_files < list_data_files(out)


def test_maps_from_extract_files_match_maps_from_extract_lines_table(make_tables, out):
    tables = make_tables(**make_site(1))
    run_visit_extract(tables, f"{out}/extracts", "north", 1)
    from_files_df = maps.run_daily_maps(
        tables, f"{out}/a", "north", 1, extracts=f"{out}/extracts"
    )
    from_lines_df = maps.run_daily_maps(tables, f"{out}/b")
    assert_same_rows(
        summarise_surfaces(from_files_df, DAILY_FIELD_KEYS),
        summarise_surfaces(from_lines_df, DAILY_FIELD_KEYS),
    )
    with pytest.raises(InvalidScope, match="no files for 2025-09-29_open"):
        maps.run_daily_maps(
            tables, f"{out}/a", start=datetime(2025, 9, 29), extracts=f"{out}/extracts"
        )


def test_archived_day_is_rendered_in_metres_for_selected_client(
    spark, make_tables, out, tmp_path
):
    tables = make_tables(**merge_tables(make_site(1), make_site(2, "south")))
    maps.run_archived_day_maps(
        tables, out, "south", date(2025, 8, 18), "exponential", pictures=str(tmp_path)
    )
    assert {path.name for path in list_data_files(tmp_path / "2/2025-08-18")} == {
        "signal.png",
        "time.png",
    }
    actual = [
        (row.id_campaign, row.stat_date, row.xs[-1])
        for row in maps.read_surfaces(spark, out).collect()
    ]
    assert actual == [(2, date(2025, 8, 18), 5.0)] * 2


def decode_png(path: Path) -> np.ndarray:
    content, chunks = path.read_bytes(), {}
    assert content.startswith(b"\x89PNG\r\n\x1a\n")
    offset = 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = content[offset + 8 : offset + 8 + length]
        assert struct.unpack_from(">I", content, offset + 8 + length) == (
            zlib.crc32(chunk_type + chunks[chunk_type]),
        )
        offset += 12 + length
    assert (
        chunks[b"PLTE"][:3] == b"\x00\xff\xff"
        and chunks[b"PLTE"][297:] == b"\xff\x00\x00\x00\x00\x00\xff\xff\xff"
    )
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    return np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )[:, 1:]


def get_image_inodes(out: str) -> dict[str, int]:
    """Map each image's relative path to its inode, which changes whenever the image is re-rendered."""
    image_dir = Path(out, "pictures")
    return {
        str(path.relative_to(image_dir)): path.stat().st_ino
        for path in list_data_files(image_dir)
    }


def stop(*_) -> None:
    raise KeyboardInterrupt
