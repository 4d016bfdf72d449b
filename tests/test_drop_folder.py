"""Tests for drop folder ingestion, using the standard library's CSV reader as the reference."""

import csv
import io
import random
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from roomtally.schema import LISTING_COLUMNS, REQUIRED_LISTING_COLUMNS
from roomtally.sources import drop_folder, queries
from roomtally.sources.archive import unpack_files
from roomtally.sources.cells import parse_records
from roomtally.sources.csv_reader import profile_files, read_records
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.tables import LoadCounts, read_stored
from tests.support import (
    bag,
    parse_csv_rows,
    read_csv_files,
    parse_csv_records,
    create_input_df,
    get_partition_sizes,
    read_table,
    rows,
    write_files,
)


def reference_loaded_rows(files, columns=LISTING_COLUMNS, **dialect):
    return Counter(
        (name, *map(record.get, columns))
        for name, content in files.items()
        for record in parse_csv_records(content, **dialect)
    )


def test_load_uses_per_file_headers(spark, tables):
    assert bag(queries.load_snapshot_folder(spark, tables)) == reference_loaded_rows(
        read_csv_files(tables)
    )


def test_load_supports_legacy_dialect(spark, tables):
    expected = reference_loaded_rows(
        read_csv_files(tables, "legacy"), delimiter=";", encoding="latin-1"
    )
    assert bag(queries.load_legacy_dialect(spark, tables)) == expected


def test_list_drop_folder_returns_sorted_files_with_record_counts(spark, tables):
    expected = [
        (name, name.removesuffix(".csv"), file_number, len(parse_csv_records(content)))
        for file_number, (name, content) in enumerate(
            sorted(read_csv_files(tables).items()), start=1
        )
    ]
    assert rows(queries.list_drop_folder(spark, tables)) == expected


def test_line_counts_match_readlines(spark, tables):
    expected = [
        (file["file_path"], len(io.BytesIO(file["file_bytes"]).readlines()))
        for file in read_table(tables, "drop_files")
    ]
    assert bag(queries.count_file_lines(spark, tables)) == Counter(expected)


def test_validation_reports_header_mismatches_and_ragged_rows(spark, tables):
    expected = []
    for name, content in read_csv_files(tables).items():
        header, *records = parse_csv_rows(content) or [[]]
        missing_columns = ",".join(sorted(set(REQUIRED_LISTING_COLUMNS) - set(header)))
        extra_columns = ",".join(sorted(set(header) - set(REQUIRED_LISTING_COLUMNS)))
        short_rows = sum(len(cells) < len(header) for cells in records)
        long_rows = sum(len(cells) > len(header) for cells in records)
        is_valid = not (missing_columns or short_rows or long_rows)
        expected.append(
            (
                name,
                len(header),
                missing_columns,
                extra_columns,
                short_rows,
                long_rows,
                is_valid,
            )
        )
    assert bag(queries.validate_drop_files(spark, tables)) == Counter(expected)


def test_second_load_overwrites_first(spark, tables):
    first_count = len(read_table(tables, "listings"))
    second_count = reference_loaded_rows(read_csv_files(tables)).total()
    expected = [
        (1, 0, first_count, first_count),
        (2, first_count, second_count, second_count),
    ]
    assert rows(queries.replace_listings(spark, tables)) == expected


def generate_adversarial_csv(seed):
    """Generate CSV bytes with record-like quoted cells, unbalanced quotes and mixed line endings."""
    rng = random.Random(seed)
    buffer = io.StringIO()
    buffer.write(rng.choice(["a,b,c\n", '\ufeff"c","a\n",b,a\r\n']))
    for _ in range(30):
        tokens = ['"', '""', ",", "\n", "\n", "\r\n", "x,y,z\n", "é", "\\", "\0"]
        cells = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5)]
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(cells[: rng.choice([0, 1, 3, 3, 3, 4, 5])])
        buffer.write(rng.choice(["", "", '5" screen,x,y\n', '"x"y",1,2\n']))
    return buffer.getvalue().encode() + rng.choice([b"", b"no,line,end"])


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 64, 500, 1 << 20])
def test_records_are_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    contents = {f"{seed}.csv": generate_adversarial_csv(seed) for seed in range(8)}
    files = drop_folder.list_snapshot_files(spark, write_files(tmp_path, contents))
    records_df = read_records(
        spark, files, {name: name for name in "abc"}, CsvDialect(), block_bytes
    )
    assert bag(records_df) == reference_loaded_rows(contents, "abc")

    counts_df = profile_files(spark, files, CsvDialect(), block_bytes).select(
        "name", "record_count"
    )
    assert dict(rows(counts_df)) == {
        name: len(parse_csv_records(content)) for name, content in contents.items()
    }
    line_counts = dict(
        rows(drop_folder.count_file_lines(spark, str(tmp_path), block_bytes))
    )
    assert line_counts == {
        name: len(io.BytesIO(content).readlines()) for name, content in contents.items()
    }


@settings(max_examples=500, deadline=None)
@given(st.text('a,"\n\r', max_size=25))
def test_parse_records_matches_stdlib_for_any_cell_count(text):
    parsed = parse_records(text, 3, ",")
    actual = [
        (cell_count, *row)
        for cell_count, table in parsed.items()
        for row in rows(table)
    ]
    records = sorted(parse_csv_rows(text.encode()), key=len)
    assert actual == [
        (len(cells), *(c or None for c in [*cells, "", ""][:3])) for cells in records
    ]


def test_fully_ragged_block_parse_time_is_comparable_to_regular_block():
    def measure_parse_time(line_end):
        record = ",".join(["12345", '"A flat, with a view"', *["some value"] * 18])
        text = (record + line_end) * 20_000
        start_time = time.process_time()
        parse_records(text, 20, ",")
        return time.process_time() - start_time

    regular_seconds, ragged_seconds = map(
        min,
        zip(*[(measure_parse_time("\n"), measure_parse_time(",\n")) for _ in range(7)]),
    )
    assert ragged_seconds < 3 * regular_seconds


def test_failed_load_preserves_existing_rows(spark, tmp_path, mounted):
    def write_and_load(folder_name, content, **load_options):
        write_files(tmp_path / folder_name, {"a.csv": content})
        return drop_folder.load_snapshot(
            spark, f"{mounted}/{folder_name}", f"{mounted}/table", **load_options
        )

    assert write_and_load("good", "id\n1\n2\n").inserted == 2
    with pytest.raises(PythonException, match="not valid utf-8"):
        write_and_load("other encoding", "id\né\n".encode("latin-1"), allow_empty=True)
    with pytest.raises(ValueError, match="No records"):
        write_and_load("empty", "id\n")
    with pytest.raises(ValueError, match="more than 2 columns"):
        write_and_load("headless", "1,2,3\n4,5,6\n", max_columns=2)
    assert sorted(rows(read_stored(spark, f"{mounted}/table").select("id"))) == [
        ("1",),
        ("2",),
    ]


def test_large_file_is_partitioned_across_all_cores(spark, tmp_path):
    folder = write_files(
        tmp_path, {"large.csv": "id,name\n" + '1,"two\nlines"\n' * 20_000}
    )
    files = drop_folder.list_snapshot_files(spark, folder)
    partition_sizes = get_partition_sizes(
        read_records(spark, files, {"id": "id"}, CsvDialect(), 1024)
    )
    assert sum(partition_sizes) == 20_000
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_extra_columns_are_renamed_to_avoid_collisions(spark, tmp_path):
    files = {
        "a.csv": "id,ID,,source_file,min.nights\n1,2,3,4,5\n,,,,6\n",
        "b.csv": "id,id\n7,8\n",
    }
    table_path = str(tmp_path / "listings")
    counts = drop_folder.load_snapshot(
        spark, write_files(tmp_path / "drop", files), table_path
    )
    stored_df = read_stored(spark, table_path).drop(*LISTING_COLUMNS[1:])
    assert counts == LoadCounts(deleted=0, inserted=3)
    assert stored_df.columns == [
        "source_file",
        "id",
        "_",
        "ID_",
        "min.nights",
        "source_file_",
    ]
    assert set(rows(stored_df)) == {
        ("a.csv", "1", "3", "2", "5", "4"),
        ("a.csv", None, None, None, "6", None),
        ("b.csv", "8", None, None, None, None),
    }


def test_read_snapshot_filters_files_and_selects_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, {"east.csv": "id\n1\n", "west.csv": "name,id\na,2\nb,\n"}
    )
    records_df = drop_folder.read_snapshot(
        spark, folder, pattern="w*.csv", columns=["id", "price"]
    )
    assert bag(records_df) == {("west.csv", "2", None): 1, ("west.csv", None, None): 1}


def test_reads_files_with_special_names_and_very_long_cells(spark, tmp_path):
    description = "long, " * 200_000
    file_names = ["_first.csv", ".second.csv", "a:b*{c}.csv", "x%20y.gz.csv"]
    folder = write_files(
        tmp_path, dict.fromkeys(file_names, f'description,id\n"{description}"\n')
    )
    (tmp_path / "folder.csv").mkdir()
    records_df = drop_folder.read_snapshot(spark, folder).select(
        "source_file", "description"
    )
    assert dict(rows(records_df)) == dict.fromkeys(file_names, description)
    files_df = drop_folder.list_drop_folder(spark, folder).select(
        "file_name", "full_path"
    )
    assert rows(files_df) == [
        (name, f"file:{tmp_path / name}") for name in sorted(file_names)
    ]


def test_file_with_non_splittable_encoding_is_read_as_one_block(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": ('id\tname\n1\t"Ċ\né"\n' * 2).encode("utf-16")}
    )
    files = drop_folder.list_snapshot_files(spark, folder)
    records_df = read_records(
        spark, files, {"name": "name"}, CsvDialect("\t", "utf-16"), 8
    )
    assert bag(records_df) == {("a.csv", "Ċ\né"): 2, ("a.csv", "name"): 1}


def test_corrupt_file_fails_load_but_does_not_abort_validation(spark, tmp_path):
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {"binary.csv": b"\xff\xfe\x00,\n\x80\n", "open.csv": b'id\n"1,2'}
    folder = write_files(tmp_path, {"good.csv": b"id\n1\n", **corrupt_files})
    validation_df = drop_folder.validate_drop_files(spark, folder, ["id"])
    status_df = validation_df.select("file_name", "is_valid")
    assert dict(rows(status_df)) == {
        "good.csv": True,
        "binary.csv": False,
        "open.csv": True,
    }
    with pytest.raises(PythonException, match="binary.csv is not valid utf-8"):
        drop_folder.read_snapshot(spark, folder).collect()


@pytest.mark.parametrize(
    "job",
    [
        drop_folder.list_drop_folder,
        drop_folder.count_file_lines,
        drop_folder.validate_drop_files,
        drop_folder.read_snapshot,
    ],
)
def test_rejects_missing_or_non_directory_path(spark, tmp_path, job):
    write_files(tmp_path, {"file.csv": "id\n"})
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "missing"))
    with pytest.raises(NotADirectoryError):
        job(spark, str(tmp_path / "file.csv"))


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n", "§"])
def test_rejects_invalid_delimiter(delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        CsvDialect(delimiter)


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    archive_df = create_input_df(
        spark, "drop_files", [{"file_path": "../escaped", "file_bytes": b""}]
    )
    with pytest.raises(PythonException, match="outside the folder"):
        unpack_files(archive_df, str(tmp_path / "drop"))
    assert not (tmp_path / "escaped").exists()
