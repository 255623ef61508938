"""Test compaction, migration, repair and backfill by inspecting files on disk. The corrupt data is synthetic."""

import gzip
from datetime import date, datetime

import pytest
from cloakfeed.lake.erasure import erase_deleted
from cloakfeed.lake.maintenance import compact, migrate, repartition_by_event_hour
from cloakfeed.lake.mirror import LakeMirror
from cloakfeed.lake.repair import repair
from cloakfeed.service import Client
from cloakfeed.sinks.lake import Lake
from cloakfeed.sources.lake import extract_records
from cloakfeed.sources.tables import read_table
from tests.support.awkward import make_event, line
from tests.support.brute_force import (
    validate_line,
    group_rows,
    is_visible,
    canonicalize_json,
    parse_lake_file,
)
from tests.support.folders import (
    crash_on_move,
    read_lake_lines,
    lake_records,
    write_landing_file,
    write_atomically,
    visible_files,
)
from tests.support.services import CountingService
from tests.support.tables import assert_same_rows, create_table_df


@pytest.fixture
def old(spark, tmp_path, awkward_tables):
    for file in awkward_tables["lake_files"]:
        write_atomically(
            tmp_path / "old" / file["folder"] / file["file_name"], file["content"]
        )
    return Lake(spark, tmp_path / "old")


def read_canonical_records(path):
    return sorted(
        (folder, canonicalize_json(text)) for folder, text in lake_records(path)
    )


def find_unreadable_files(tables):
    return [
        file
        for file in tables["lake_files"]
        if parse_lake_file(file["file_name"], file["content"]) is None
    ]


def test_compaction_preserves_records_across_crash_and_retry(
    old, tmp_path, awkward_tables
):
    records_before = read_canonical_records(tmp_path / "old")
    with crash_on_move("year=", survivors=1):
        compact(old)
    assert (
        sorted(
            (row.folder, canonicalize_json(row.line))
            for row in extract_records(old.files()).collect()
        )
        == records_before
    )
    assert {row.files_after for row in compact(old).collect()} == {1}
    assert read_canonical_records(tmp_path / "old") == records_before
    for file in find_unreadable_files(awkward_tables):
        assert (
            tmp_path / "old" / file["folder"] / file["file_name"]
        ).read_bytes() == file["content"]
    retained_contents = {
        path.read_bytes() for path in (tmp_path / "old").rglob("*") if path.is_file()
    }
    assert all(
        file["content"] in retained_contents for file in awkward_tables["lake_files"]
    )
    compacted_files = visible_files(tmp_path / "old")
    compact(old)
    assert visible_files(tmp_path / "old") == compacted_files


@pytest.mark.parametrize("step", ["_pending/", "_replaced/", "a/", "_committed/"])
def test_readers_see_each_record_once_after_interrupted_replacement(
    spark, tmp_path, step
):
    for i, folder in enumerate("aabb"):
        write_landing_file(tmp_path / folder / f"{i}.json.gz", line(after=str(i)))
    lake = Lake(spark, tmp_path)
    expected = lake_records(tmp_path)
    with crash_on_move(step):
        lake.write(lake.read(), replaces=lake.files())
    for records_df in (lake.read(), extract_records(lake.files())):
        assert sorted(records_df.select("folder", "line").collect()) == expected


def test_well_formed_files_are_split_without_parsing_records(spark, monkeypatch):
    monkeypatch.setattr("cloakfeed.sources.lake.split_by_parsing", None)
    texts = [line(after='}{"schema":'), line(after="\n")]
    contents = gzip.compress("\r\n".join(texts).encode()), b"".join(
        gzip.compress(text.encode()) for text in texts
    )
    files_df = create_table_df(
        spark,
        "lake_files",
        [{"file_name": "a", "content": content} for content in contents],
    )
    assert [row.line for row in extract_records(files_df).collect()] == texts * 2


def test_erasure_removes_all_copies_and_reports_uncleared_files(spark, tmp_path):
    changes = [
        make_event(i, doc_id=doc_id, op=op, ord=i)
        for i, (doc_id, op) in enumerate(zip((1, 1, 1, 2), "cdcc"))
    ]
    created, deleted, recreated, unrelated = (
        line(source={"ord": i}, after=f"text {i}") for i in range(4)
    )
    files = {
        "a/mixed.gz": (created, unrelated, created),
        "a/void.gz": (deleted,),
        "b/kept.gz": (recreated,),
    }
    for path, texts in (
        files | {"b/.open.gz": (created,), "_replaced/old/a/x.gz": (created,)}
    ).items():
        write_landing_file(tmp_path / path, *texts)
    write_atomically(tmp_path / "b/cut.gz", b"\x1f\x8b")
    lake = Lake(spark, tmp_path)
    events_df = create_table_df(spark, "change_events", changes)
    files_before = visible_files(tmp_path / "b")

    with crash_on_move("a/void.gz"):
        erase_deleted(lake, events_df)
    erasure = erase_deleted(lake, events_df)
    assert (
        lake_records(tmp_path) == [("a", unrelated), ("b", recreated)]
        and visible_files(tmp_path / "b") == files_before
    )
    assert dict(erasure.erased.collect()) == {
        "a": 3,
        "_replaced/old/a": 1,
    } and not read_lake_lines(tmp_path / "_replaced")
    not_cleared = {
        (folder, name.partition("-")[0])
        for folder, name in erasure.not_cleared.collect()
    }
    assert not_cleared == {("a", ".draft"), ("b", ".open.gz"), ("b", "cut.gz")}
    assert len(list(tmp_path.rglob("*.gz"))) == 6


def test_mirror_sync_is_incremental_and_atomic(spark, tmp_path):
    partitions = [f"year=2025/month=01/day=01/hour=0{hour}" for hour in range(3)]
    for partition in partitions:
        write_landing_file(
            tmp_path / "lake" / partition / "a.gz", line(after=partition[-1])
        )
    mirror = LakeMirror(Lake(spark, tmp_path / "lake"), tmp_path / "table")

    def read_documents(*args):
        return sorted(row.after_doc for row in mirror.read(*args).collect())

    mirror.sync()
    write_landing_file(tmp_path / "lake" / partitions[1] / "b.gz", line(after="late"))
    write_atomically(tmp_path / "lake" / partitions[1] / "cut.gz", b"\x1f\x8b")
    (tmp_path / "lake" / partitions[0]).rename(tmp_path / "expired")
    with crash_on_move("_commits/"):
        mirror.sync()
    assert read_documents() == ["0", "1", "2"]
    assert (
        sorted(row.folder for row in mirror.sync().collect()) == partitions[:2]
        and mirror.sync().isEmpty()
    )
    assert read_documents() == ["1", "2", "late"] and read_documents(
        (datetime(2025, 1, 1, 2), datetime(2025, 1, 2))
    ) == ["2"]
    assert mirror.damaged_files().collect() == [(partitions[1], "cut.gz")]


def test_hour_range_prunes_partitions_for_reads_and_compaction(old, tmp_path):
    hour_range = datetime(2024, 12, 31, 12), datetime(2025, 1, 1, 12)
    assert {
        path.split("/")[-3] + path.split("/")[-2]
        for path in old.files(hour_range).inputFiles()
    } == {
        "day=31hour=12",
        "day=01hour=11",
    }
    files_before = visible_files(tmp_path / "old")
    compact(old, hour_range)
    changed = {
        path.rpartition("/")[0]
        for path in files_before.keys() ^ visible_files(tmp_path / "old").keys()
    }
    assert changed == {
        "year=2024/month=12/day=31/hour=12",
        "year=2025/month=01/day=01/hour=11",
    }


def test_migration_writes_one_line_per_record_and_reports_corrupt_files(
    spark, old, tmp_path, awkward_tables
):
    for _ in range(2):
        migration = migrate(old.files(), Lake(spark, tmp_path / "new"))
    assert read_canonical_records(tmp_path / "new") == read_canonical_records(
        tmp_path / "old"
    )
    assert len(read_lake_lines(tmp_path / "new")) == len(awkward_tables.lake_records)
    corrupt_files = [
        file
        for file in find_unreadable_files(awkward_tables)
        if is_visible(file["file_name"]) and file["content"]
    ]
    assert_same_rows(migration.damaged_files, corrupt_files)


def test_migration_raises_on_record_count_mismatch(spark, old, tmp_path):
    write_landing_file(
        tmp_path / "new/year=2024/month=12/day=31/hour=11/stray.json.gz", line()
    )
    with pytest.raises(RuntimeError, match="hour=11 differ by 1"):
        migrate(old.files(), Lake(spark, tmp_path / "new"))


def test_repartition_reports_written_counts_and_preserves_source_lake(
    spark, old, tmp_path
):
    files_before = visible_files(tmp_path / "old")
    report_df = repartition_by_event_hour(
        old.files(), Lake(spark, tmp_path / "new")
    ).select("folder", "records")
    written = [
        {"folder": folder, "value": value}
        for folder, value in read_canonical_records(tmp_path / "new")
    ]
    assert_same_rows(
        report_df,
        [{**key, "records": len(rows)} for key, rows in group_rows(written, "folder")],
    )
    assert sorted(row["value"] for row in written) == sorted(
        value for _, value in read_canonical_records(tmp_path / "old")
    )
    assert visible_files(tmp_path / "old") == files_before


def test_repair_writes_reported_records_and_is_idempotent(
    spark, old, tmp_path, awkward_tables
):
    events_df = read_table(spark, awkward_tables.folder, "change_events")
    service = CountingService(tmp_path / "calls")
    report_df = repair(old, events_df, Client(service))
    written = [
        {"folder": folder, **validate_line(text).flat()}
        for folder, text in lake_records(tmp_path / "old")
    ]
    assert_same_rows(report_df.drop("action"), written)
    upserted_keys = {
        (row.rs, row.source_ts_ms, row.ord)
        for row in report_df.collect()
        if row.action in ("repaired", "inserted")
    }
    files_after_repair = visible_files(tmp_path / "old")
    assert any(path.endswith("far-times.json.gz") for path in files_after_repair)

    assert {
        row.action for row in repair(old, events_df, Client(service)).collect()
    } == {"kept"}
    assert (visible_files(tmp_path / "old"), service.calls()) == (
        files_after_repair,
        len(upserted_keys),
    )
