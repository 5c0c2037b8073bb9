"""CSV dialect of uploads: quoting, NULL versus '', line breaks in quotes, refusal of bad files.

The uploads below are made up for the test.
"""

from __future__ import annotations

from rolodex.sources import csv_upload
from rolodex.sources.csv_upload import csv_scan, file_lines

HEADER = "nombre,apellido,empresa,direccion,ciudad,estado,cp,tel1,tel2,correo,depto"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_dialect(spark):
    files = {
        "a.csv": [
            HEADER,
            'Ana,Ruiz,"Acme, Inc",,"",tx,01234,555-1,,ana@example.com,Sales',
            'Bo,"O""Neil",,"12 Main St',
            'Suite 4",Austin,TX,,\\N,c:\\path,bo@example.com, Ops ',
        ],
        "b.csv": [
            HEADER + "\r",
            "Cy,Lee,,,,,,,,cy@example.com,HR\r",
        ],
        "c.csv": [HEADER, "Di,Ng,,,,,,,,di@example.com,HR", "Ed,Ox,,,,,,,,ed@example.com"],
    }
    rows, refused = csv_scan(_lines(spark, files))
    got = {(r["file_name"], r["record_no"]): r for r in rows.collect()}
    assert sorted(got) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    ana = got[("a.csv", 1)]
    assert ana["company_name"] == "Acme, Inc" and ana["address"] is None and ana["city"] == ""
    assert ana["state"] == "tx" and ana["zip"] == "01234" and ana["phone2"] is None
    bo = got[("a.csv", 2)]
    assert bo["last_name"] == 'O"Neil' and bo["address"] == "12 Main St\nSuite 4"
    assert bo["phone1"] == "\\N" and bo["phone2"] == "c:\\path" and bo["department"] == " Ops "
    assert got[("b.csv", 1)]["department"] == "HR"
    bad = refused.collect()
    assert [(r["file_name"], r["line_no"], r["n_fields"]) for r in bad] == [("c.csv", 3, 10)]


def test_quote_parity_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(csv_upload, "BLOCK_LINES", 2)
    lines = [HEADER]
    for i in range(9):
        lines += [f'N{i},L,,"line one', f'line two",C,TX,,,,n{i}@example.com,D']
    rows, refused = csv_scan(_lines(spark, {"x.csv": lines}))
    assert refused.count() == 0
    got = sorted((r["record_no"], r["address"]) for r in rows.collect())
    assert got == [(i + 1, "line one\nline two") for i in range(9)]


def test_a_stray_quote_refuses_the_file_before_records_are_built(spark, monkeypatch):
    monkeypatch.setattr(csv_upload, "BLOCK_LINES", 64)
    good = "Di,Ng,,,,,,,,di@example.com,HR"
    files = {
        "stray.csv": [HEADER, good, 'Ed,"Ox,,,,,,,,ed@example.com,HR'] + [good] * 2000,
        "header.csv": [HEADER + '"', good],
        "shifted.csv": [HEADER, 'Ed,"Ox,,,,,,,,ed@example.com,HR', good, 'Flo",Ax,,,,,,,flo@example.com,HR'],
        "empty line.csv": [HEADER, good, ""],
        "good.csv": [HEADER, good],
        "only header.csv": [HEADER],
    }
    rows, refused = csv_scan(_lines(spark, files))
    found = {r["file_name"]: (r["line_no"], r["record_no"], r["n_fields"]) for r in refused.collect()}
    assert found == {"stray.csv": (3, 2, -1), "header.csv": (1, 0, -1), "empty line.csv": (3, 2, 1)}
    accepted = {(r["file_name"], r["record_no"]): r["last_name"] for r in rows.collect()}
    assert accepted == {("good.csv", 1): "Ng", ("shifted.csv", 1): f'Ox,,,,,,,,ed@example.com,HR\n{good}\nFlo'}
    # Lines are gathered into records only after the refused files are gone.
    plan = refused._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_a_record_beyond_the_limit_refuses_the_file(spark, monkeypatch):
    monkeypatch.setattr(csv_upload, "LONGEST_RECORD", 100)
    fields = ",,,,,,,,,,"
    files = {"fits.csv": [HEADER, "x" * 89 + fields + "y"], "long.csv": [HEADER, "x" * 90 + fields + "y"]}
    rows, refused = csv_scan(_lines(spark, {name: ["a", *lines[1:]] for name, lines in files.items()}))
    assert [r["file_name"] for r in rows.collect()] == ["fits.csv"]
    assert [(r["file_name"], r["n_fields"]) for r in refused.collect()] == [("long.csv", -1)]


def test_files_are_read_in_splits(spark, tmp_path):
    files = {
        "a.csv": [HEADER] + [f'N{i},"L\r",,,,,,,,n{i}@example.com,"D' + "\n" * (i % 3) + '"' for i in range(300)],
        "b.csv": [HEADER + "\r", "Cy,Lee,,,,,,,,cy@example.com,HR\r"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = file_lines(spark, str(tmp_path))
        got = sorted(tuple(r) for r in read.collect())
        assert read.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    physical = {name: "\n".join(lines).split("\n") for name, lines in files.items()}
    assert got == sorted((name, i + 1, line) for name, lines in physical.items() for i, line in enumerate(lines))
    rows, refused = csv_scan(file_lines(spark, str(tmp_path)))
    assert refused.isEmpty() and rows.count() == 301


def test_records_come_from_lines_that_are_read_once(spark, tmp_path):
    files = {"a.csv": [HEADER, "Cy,Lee,,,,,,,,cy@example.com,HR", 'Bo,Ox,,"1 Main', 'St",,,,,,bo@example.com,HR'], "b.csv": [HEADER, "Di,Ng"]}
    _lines(spark, files).write.parquet(str(tmp_path / "lines"))
    rows, refused = csv_scan(spark.read.parquet(str(tmp_path / "lines")))
    assert not [f for df in (rows, refused) for f in df.inputFiles() if str(tmp_path) in f]
    assert sorted((r["file_name"], r["record_no"], r["address"]) for r in rows.collect()) == [("a.csv", 1, None), ("a.csv", 2, "1 Main\nSt")]
    assert [r["file_name"] for r in refused.collect()] == ["b.csv"]
