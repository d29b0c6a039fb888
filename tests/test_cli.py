import pytest

from flightcase import cli
from flightcase.queries import all_queries
from tests.small_delivery import FILES, write_files
from tests.support import collect_sorted


@pytest.fixture
def run(spark, capsys, monkeypatch):
    # Skip cleanup: other tests in this session still read from their working directories.
    monkeypatch.setattr(cli, "release_all", lambda spark: None)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_load_merge_append_and_query_end_to_end(spark, run, tmp_path):
    initial_dir = write_files(tmp_path / "first", FILES)
    corrected_csv = FILES["flights/03.csv"].replace("120,900", "120,950")
    correction_dir = write_files(tmp_path / "second", {"flights/03.csv": corrected_csv})
    warehouse = tmp_path / "warehouse"

    assert "fact_flight" in run("load", initial_dir, warehouse, "--profile", "strict")
    assert " 3000|" in run("query", "total_miles", warehouse)

    run("merge", warehouse, "--flights", f"{correction_dir}/flights/03.csv")
    run("export", warehouse, tmp_path / "reports")
    assert (tmp_path / "reports" / "miles.csv").read_text() == "total_miles\n3050\n"

    run("append", initial_dir, warehouse, "--name", "again")
    counts_sql = "SELECT (SELECT count(*) FROM fact_flight) a, (SELECT count(*) FROM fact_case) b"
    run("sql", counts_sql, warehouse, "--output", tmp_path / "counts")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "counts"))) == [(12, 16)]


def test_staged_delivery_can_be_audited_before_load(spark, run, tmp_path):
    # These lines are intentionally invalid.
    invalid_files = {
        "cases/_late.csv": "header\r\n\r\nshort\r\n2020-03-04,Moor,Nowhere,,1,0\r\n"
    }
    run(
        "stage",
        write_files(tmp_path / "in", FILES | invalid_files),
        tmp_path / "staged",
    )

    def run_query(name):
        run("query", name, tmp_path / "staged", "--output", tmp_path / name)
        return collect_sorted(spark.read.parquet(str(tmp_path / name)))

    assert run_query("audit_drop_files")[0] == ("cases/_late.csv", 6, 1, 1, 1, 0)
    assert ("state", "Nowhere", 1) in [row[:3] for row in run_query("unmatched_keys")]
    with pytest.raises(SystemExit, match="fact_flight"):
        run("query", "total_miles", tmp_path / "staged")


@pytest.mark.parametrize("command", ["load", "merge"])
def test_missing_input_exits_with_error_message(run, tmp_path, command):
    with pytest.raises(SystemExit, match="no file or folder"):
        run(command, tmp_path / "missing", tmp_path / "warehouse")
