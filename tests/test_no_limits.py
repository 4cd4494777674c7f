"""Long chains of re-keyed records and long cells are handled whole."""

import csv

import pytest
from snaptrail.sources.csv_exports import read_csv_exports


def test_a_long_csv_cell_is_read(spark, tmp_path):
    folder = tmp_path / "export_id=7"
    folder.mkdir()
    (folder / "part-0.csv").write_text("a,b\n1," + "x" * 140_000 + "\n")
    (row,) = read_csv_exports(spark, str(tmp_path)).collect()
    assert (row["export_id"], len(row["cells"][1])) == (7, 140_000)


def test_odd_csv_files(spark, tmp_path):
    """Quotes, commas and line ends in cells, empty cells at both ends, an empty file, and a row that lacks a cell."""
    header = ["", 'a "b"', "c\nd"]
    rows = [["", "", ""], ['say "x, y"', "1\r\n2\n", ""], [" p ", '"', ","], ["é", "\n\n", "z"]]
    with open(tmp_path / "sheet_12.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])
    (tmp_path / "sheet_13.csv").write_text("")
    (tmp_path / "sheet_14.csv").write_text("only\nlast line without an end")
    found = sorted(map(tuple, read_csv_exports(spark, str(tmp_path)).collect()))
    assert found == [(12, n + 1, header, r) for n, r in enumerate(rows)] + [(14, 1, ["only"], ["last line without an end"])]
    (tmp_path / "sheet_15.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="sheet_15.csv: row 2"):
        read_csv_exports(spark, str(tmp_path)).collect()


def test_parts_of_a_csv_file_are_read_by_several_tasks(spark, tmp_path):
    rows = [[str(n), f"x\n{n}"] for n in range(2_000)]
    with open(tmp_path / "sheet_1.csv", "w", newline="") as f:
        csv.writer(f).writerows([["n", "text"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_csv_exports(spark, str(tmp_path))
        assert [r["cells"] for r in found.orderBy("row_index").collect()] == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
