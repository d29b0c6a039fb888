import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightcase.plans.loading.scans import quarantine_ragged_lines
from flightcase.schemas import LOOKUP_FIELDS
from flightcase.sources import csv_reader, files
from flightcase.sources.csv_reader import CsvFiles, read_csv
from flightcase.sources.csv_writer import (
    read_report_file,
    write_field_files,
    write_line_files,
    write_report_file,
)
from tests.odd_tables import NAMES
from tests.small_delivery import write_files
from tests.support import make_df, collect_sorted, settings


def read_codes(spark, paths, **options) -> list[str]:
    lines_df = read_csv(spark, paths, LOOKUP_FIELDS, **options)
    return [code for _, code in collect_sorted(lines_df, "line_id", "code")]


def test_reads_any_file_name_and_recurses_only_when_enabled(spark, tmp_path):
    names = [".dot", "_under score.csv", "a[1]*.csv", "b.txt", "c", "old/d.csv"]
    input_dir = write_files(tmp_path, {name: f"header\n{name},x\n" for name in names})
    assert read_codes(spark, input_dir) == names[:-1]
    assert read_codes(spark, input_dir, recursive=True) == names


def test_accepts_single_path_or_list_of_paths(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {name: f"header\n{name},x\n" for name in ("_a", "b", "c")}
    )
    assert read_codes(spark, f"{input_dir}/_a") == ["_a"]
    assert read_codes(spark, [f"{input_dir}/c", f"{input_dir}/_a"]) == ["_a", "c"]


def test_compressed_files_are_read_even_if_hidden(spark, tmp_path):
    for name in ("_a.csv.gz", "b.csv.gz"):
        (tmp_path / name).write_bytes(gzip.compress(b"header\n" + b"K1,x\n" * 500))
    assert read_codes(spark, str(tmp_path)) == ["K1"] * 1000


def test_empty_input_returns_no_rows_and_missing_input_raises(spark, tmp_path):
    assert read_codes(spark, str(tmp_path)) == []
    assert (
        read_codes(spark, write_files(tmp_path, {"empty": "", "header_only": "a,b\n"}))
        == []
    )
    with pytest.raises(FileNotFoundError):
        read_codes(spark, str(tmp_path / "missing"))


def test_ragged_lines_are_quarantined_with_raw_text(spark, tmp_path):
    content = 'a,b\r\n"K1","x, ""y"" \\"\r\n\r\nshort\nl,o,ng\n,\na,b'
    lines_df = read_csv(
        spark, write_files(tmp_path / "in", {"list.csv": content}), LOOKUP_FIELDS
    )
    valid_df = quarantine_ragged_lines(lines_df, str(tmp_path / "aside"))
    assert collect_sorted(valid_df, *LOOKUP_FIELDS) == [
        ("", ""),
        ("K1", 'x, "y" \\'),
        ("a", "b"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "aside" / "is_ragged=true"))
    assert collect_sorted(quarantined_df, "ragged_line") == [("l,o,ng",), ("short",)]


@pytest.mark.parametrize("files_per_scan", [3, 100])
@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_ids_follow_file_order_regardless_of_splits(
    spark, tmp_path, monkeypatch, split_bytes, files_per_scan
):
    monkeypatch.setattr(csv_reader, "_FILES_PER_SCAN", files_per_scan)
    line_counts = {"a": 3, "b": 900, "c": 40, "d": 300}
    expected = {
        name: [f"{name}{line}" for line in range(count)]
        for name, count in line_counts.items()
    }
    contents = {
        name: ",x\n".join(["header", *lines, ""]) for name, lines in expected.items()
    }
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        rows = collect_sorted(
            read_csv(spark, write_files(tmp_path, contents), LOOKUP_FIELDS)
        )
    assert [row[2] for row in rows] == sum(expected.values(), [])
    assert len({row[0] for row in rows}) == len(rows)


def test_whitespace_lines_are_flagged_as_ragged_and_empty_lines_skipped(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, {"list.csv": "a,b\n   \n\n\t\r\n\r\nB\n , \n"})
    lines = collect_sorted(
        read_csv(spark, input_dir, LOOKUP_FIELDS), "line_id", "code", "ragged_line"
    )
    assert [line[1:] for line in lines] == [
        ("", "   "),
        ("", "\t"),
        ("", "B"),
        (" ", None),
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_skips_only_first_line_as_header_regardless_of_content(
    spark, tmp_path, split_bytes
):
    codes = [f"K{line}" for line in range(100)]
    headers = {"a": "", "b": "\r", "c": "  ", "d": "K0,x"}
    contents = {
        name: f"{header}\n" + ",x\n".join([*codes, ""])
        for name, header in headers.items()
    }
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with settings(spark, split_conf | {"spark.sql.files.maxPartitionNum": "1"}):
        assert read_codes(spark, write_files(tmp_path, contents)) == codes * len(
            headers
        )


def test_file_names_are_preserved_and_unique_across_directories(spark, tmp_path):
    names = ["2020/a~202001", "2020/a~202002", "2021/a~202001"]
    input_dir = write_files(tmp_path, dict.fromkeys(names, "header\nK1,x\n"))
    lines_df = read_csv(
        spark, [f"{input_dir}/2020", f"{input_dir}/{names[2]}"], LOOKUP_FIELDS
    )
    assert collect_sorted(lines_df, "file_name") == [(name,) for name in names]
    listed_files = CsvFiles.at(spark, f"{input_dir}/2020").members
    assert [file.name for file in listed_files] == ["a~202001", "a~202002"]


def test_multipart_round_trip_preserves_values_and_order(spark, tmp_path):
    names = [*NAMES, "New\nTown", "a\r\nb\r", "\n", "100%", "%,", "%25", "%\n"]
    states_df = make_df(
        spark, "raw_states", [(n, name, name) for n, name in enumerate(names)]
    )
    states_df = states_df.repartition(3).withColumn("file_name", F.lit("states.csv"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        csv_files = write_field_files(
            states_df, LOOKUP_FIELDS, str(tmp_path / "out"), order="line_no"
        )
    assert len(csv_files.members) > 1
    assert all(Path(file.path).name.startswith("part-") for file in csv_files.members)
    lines = collect_sorted(csv_files.read(LOOKUP_FIELDS))
    assert [line[1:] for line in lines] == [
        ("states.csv", name, name, None) for name in names
    ]


def test_archived_lines_are_restored_byte_for_byte(spark, tmp_path):
    archived_rows = [
        (9, "a/_x.csv", "K2,b"),
        (2, "a/_x.csv", " \r"),
        (5, "a/_x.csv", ""),
    ]
    (file,) = write_line_files(
        make_df(spark, "drop_lines", archived_rows), str(tmp_path / "out")
    ).members
    assert (file.name, files.read_text(spark, file.path)) == (
        "a/_x.csv",
        " \r\n\nK2,b\n",
    )


def test_large_archived_file_is_restored_as_ordered_parts_with_headers(spark, tmp_path):
    archive_df = make_df(
        spark, "drop_lines", [(n**3, "big.csv", f"K{n},x") for n in range(120)]
    )
    csv_files = write_line_files(archive_df, str(tmp_path / "out"), lines_per_part=10)
    assert len(csv_files.members) == 12
    lines = collect_sorted(csv_files.read(LOOKUP_FIELDS), "line_id", "code")
    assert [code for _, code in lines] == [f"K{n}" for n in range(1, 120)]


def test_write_line_files_prevents_path_traversal(spark, tmp_path):
    paths = ["", "../escape.csv", "/absolute.csv", "a//b", "file=(x)/y", "plain.gz"]
    archive_df = make_df(
        spark, "drop_lines", [{"file_path": p, "line_text": "K1,x"} for p in paths * 2]
    )
    lines_df = write_line_files(archive_df, str(tmp_path / "root")).read(LOOKUP_FIELDS)
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert collect_sorted(lines_df, "file_name") == [(path,) for path in paths]


def test_report_file_is_sorted_and_overwritten(spark, tmp_path):
    path = str(tmp_path / "out" / "report.csv")
    for rows in ([(0, "stale")], [(2, None), (3, "é\n,"), (1, " a ")]):
        report_df = spark.createDataFrame(rows, "place int, name string")
        write_report_file(report_df, {"name": "Name"}, [F.desc("place")], path)
    assert Path(path).read_bytes() == 'Name\n"é\n,"\n\n a \n'.encode()
    expected_records = ["Name", '"é\n,"', "", " a "]
    assert collect_sorted(read_report_file(spark, path)) == list(
        enumerate(expected_records, 1)
    )
    assert files.list_names(spark, str(tmp_path / "out")) == ["report.csv"]
