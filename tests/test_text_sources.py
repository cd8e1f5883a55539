"""Reading delivered files kept as plain text."""

from __future__ import annotations

import os

import pytest

from feedyard.feeds import BOOKS, CLIENTS
from feedyard.plans import landing as L
from feedyard.session import local_path
from feedyard.sources import text as T


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(content)


def test_scan_text_keeps_blank_lines_and_counts_data_rows(spark, workdir):
    base = local_path(workdir)
    _write(f"{base}/in/a.csv", "header\na\n\nb\n")
    _write(f"{base}/in/b.csv", "only\n")
    lines = T.scan_text(spark, f"{workdir}/in")
    assert lines.count() == 5
    counts = {os.path.basename(r["file_path"]): r["data_rows"]
              for r in T.count_data_rows_text(spark, f"{workdir}/in").collect()}
    assert counts == {"a.csv": 3, "b.csv": 0}


def test_land_a_client_text_file(spark, workdir):
    base = local_path(workdir)
    _write(f"{base}/drop/clients.csv",
           "client_id,display_name,parent_client_id,parent_display_name,country_id\n1,A,1,A,7\n2,B,1,A,\n")
    L.land_text_file(spark, f"{workdir}/drop/clients.csv", CLIENTS, workdir, "03/07/2018")
    rows = sorted(tuple(r) for r in L.read_landing(spark, workdir, CLIENTS).collect())
    assert rows[0] == ("1", "A", "1", "A", "7", "2018", "03", "07")
    assert rows[1] == ("2", "B", "1", "A", "", "2018", "03", "07")
    assert len(rows) == 3


def test_standardize_books_from_a_dated_text_folder(spark, workdir):
    base = local_path(workdir)
    _write(f"{base}/books/year=2018/month=03/date=07/part.csv", "book_id,book_name,client_id\n9,BK9,1\n")
    L.standardize_text_folder(spark, f"{workdir}/books", BOOKS, workdir, "03/07/2018")
    assert [tuple(r) for r in L.read_snapshot(spark, workdir, "books").collect()] == \
        [("9", "BK9", "1", "2018", "03", "07")]
    with pytest.raises(Exception):
        L.standardize_text_folder(spark, f"{workdir}/books", BOOKS, workdir, "03/08/2018")
    assert L.read_snapshot(spark, workdir, "books").count() == 1


@pytest.mark.parametrize("piece", ["7b", "64b", "1m"])
def test_every_file_loses_its_first_line_however_it_is_divided(spark, workdir, piece):
    base = local_path(workdir)
    long_first = "h" * 100
    _write(f"{base}/books/year=2018/month=03/date=07/a.csv", f"{long_first}\nfirst,a\n\nfirst,a\n")
    _write(f"{base}/books/year=2018/month=03/date=07/b.csv", "only\n")
    _write(f"{base}/books/year=2018/month=03/date=08/a.csv", "id\n Zürich,\"x,y\",,\nid\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        rows = sorted(tuple(r) for r in T.load_text_folders(spark, {"books": f"{workdir}/books"}).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    day7, day8 = ("books", "2018", "03", "07"), ("books", "2018", "03", "08")
    assert rows == [(*day7, ""), (*day7, "first,a"), (*day7, "first,a"), (*day8, ' Zürich,"x,y",,'), (*day8, "id")]


def test_loading_a_day_without_a_folder_fails(spark, workdir):
    _write(f"{local_path(workdir)}/books/year=2018/month=03/date=07/a.csv", "id\nx\n")
    folders = {"books": f"{workdir}/books"}
    assert T.load_text_folders(spark, folders, ["03/07/2018"]).count() == 1
    with pytest.raises(Exception):
        T.load_text_folders(spark, folders, ["03/07/2018", "03/08/2018"]).count()
