"""Results follow the input, publishing is all or nothing, and each delivery lands once."""

from __future__ import annotations

import gzip
import os

import pytest
from workforge.plans import refresh
from workforge.sources.csv_landing import land_feeds, malformed_rows, read_feed_files, splittable_files
from workforge.sources.schemas import FEEDS, FEEDS_BY_NAME
from workforge.streaming.incremental_landing import land_incremental, read_landed_incremental

EMPLOYEES = FEEDS_BY_NAME["hris_employees"]


def _line(feed, **values) -> str:
    return ",".join('"' + values[c] + '"' if c in values else "" for c in feed.columns) + "\n"


def _landing(folder, people) -> None:
    """One made-up file per feed."""
    for feed in FEEDS:
        rows = [_line(feed, employee_id=p, hire_date="2023-01-05", department=d, location="Rome", job_level="L1") for p, d in people] if feed is EMPLOYEES else []
        (folder / f"{feed.name}_20240101.csv").write_text(",".join(feed.columns) + "\n" + "".join(rows))


def test_views_show_only_published_versions(spark, tmp_path, monkeypatch):
    landing, root = tmp_path / "in", str(tmp_path / "out")
    landing.mkdir()
    _landing(landing, [("E1", "Sales")])
    refresh.refresh_warehouse(spark, str(landing), root)
    seen = lambda: spark.sql("SELECT count(*) FROM dim_employee").first()[0]
    assert seen() == 1
    _landing(landing, [("E1", "Sales"), ("E2", "Sales")])
    with monkeypatch.context() as m:
        m.setattr(refresh, "validation_results", lambda wh: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_warehouse(spark, str(landing), root)
    assert seen() == 1
    refresh.refresh_warehouse(spark, str(landing), root)
    assert seen() == 2
    spark.catalog.dropTempView("dim_employee")
    refresh.refresh_warehouse(spark, str(landing), root)  # nothing to build
    assert seen() == 2


def test_a_refresh_writes_kept_rows_of_employees_only(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _landing(tmp_path / "in", [("E1", "Sales"), ("E1", "Finance")])
    wh, _ = refresh.refresh_warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert os.listdir(f"{wh.root}/latest") == ["latest_hris_employees"]
    published = refresh.open_published(spark, str(tmp_path / "out"))
    assert {f.name: published.latest_rows(f.name).count() for f in FEEDS} == {f.name: int(f is EMPLOYEES) for f in FEEDS}


def test_quoted_line_breaks_and_headers(spark, tmp_path):
    head = ",".join(EMPLOYEES.columns) + "\n"
    (tmp_path / "hris_employees_1.csv").write_text(head + _line(EMPLOYEES, employee_id="E1", termination_reason="moved\naway"))
    assert [r.termination_reason for r in read_feed_files(spark, str(tmp_path), EMPLOYEES).collect()] == ["moved\naway"]
    swapped = [*EMPLOYEES.columns[1::-1], *EMPLOYEES.columns[2:]]
    (tmp_path / "hris_employees_2.csv").write_text(",".join(swapped) + "\n" + _line(EMPLOYEES, employee_id="E2"))
    with pytest.raises(Exception, match="(?i)header"):
        read_feed_files(spark, str(tmp_path), EMPLOYEES).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_files_are_split_and_land_alike(spark, tmp_path, ending):
    head = ",".join(EMPLOYEES.columns) + ending
    odd = ['a ""quoted"" word', "a, comma", "", " blank ", "İ"]
    plain = "".join(_line(EMPLOYEES, employee_id=f"E{i}", termination_reason=odd[i % 5]).strip("\n") + ending for i in range(500))
    for name, more in (("plain [1]", ""), ("broken", _line(EMPLOYEES, employee_id="X", termination_reason="moved\naway").strip("\n") + ending)):
        (tmp_path / f"hris_employees_{name}.csv").write_bytes((head + plain + more).encode())
    whole = sorted(tuple(r) for r in read_feed_files(spark, str(tmp_path), EMPLOYEES).fillna("(none)").collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096b")
    try:
        in_parts, others = splittable_files(spark, str(tmp_path), EMPLOYEES, large=4096)
        assert ["plain" in p for p in in_parts] == [True] and ["broken" in p for p in others] == [True]
        rows = read_feed_files(spark, str(tmp_path), EMPLOYEES, large=4096)
        assert rows.rdd.getNumPartitions() > 4
        assert sorted(tuple(r) for r in rows.fillna("(none)").collect()) == whole and len(whole) == 1001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_compressed_file_lands_under_its_own_name(spark, tmp_path):
    text = ",".join(EMPLOYEES.columns) + "\n" + _line(EMPLOYEES, employee_id="E1", termination_reason="") + _line(EMPLOYEES, employee_id="E2")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "hris_employees_1.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "in" / "hris_employees_2.csv").write_text(text)
    expected = sorted((file, e, r) for file in ("hris_employees_1.csv", "hris_employees_2.csv") for e, r in (("E1", ""), ("E2", "None")))
    seen = lambda df: sorted((r.dw_source_file, r.employee_id, str(r.termination_reason)) for r in df.collect())
    assert seen(read_feed_files(spark, str(tmp_path / "in"), EMPLOYEES)) == expected
    assert seen(read_feed_files(spark, str(tmp_path / "in"), EMPLOYEES, large=1)) == expected
    land_incremental(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert seen(read_landed_incremental(spark, str(tmp_path / "out"))["hris_employees"]) == expected


def test_rows_with_a_wrong_number_of_fields_are_listed(spark, tmp_path):
    for feed in FEEDS:
        right = _line(feed, **{feed.key: "K1"})
        (tmp_path / f"{feed.name}_1.csv").write_text(",".join(feed.columns) + "\n" + right)
    long, short = right.strip("\n") + ",one more", "K3,E1"
    (tmp_path / f"{feed.name}_2.csv").write_text(",".join(feed.columns) + "\n" + right + long + "\n" + short + "\n")
    landed = land_feeds(spark, str(tmp_path), str(tmp_path / "tables"))
    assert {name: df.count() for name, df in landed.items()} == {f.name: 4 if f is feed else 1 for f in FEEDS}
    found = {tuple(r)[:2] + tuple(r)[3:] for r in malformed_rows(spark, str(tmp_path / "tables")).collect()}
    assert found == {(feed.name, f"{feed.name}_2.csv", row) for row in (long, short)}


def test_a_delivery_lands_once_and_a_new_one_under_its_name_too(spark, tmp_path):
    def deliver(folder: str, when: int) -> None:
        (tmp_path / "in" / folder).mkdir(parents=True)
        file = tmp_path / "in" / folder / "hris_employees_1.csv"
        file.write_text(",".join(EMPLOYEES.columns) + "\n" + _line(EMPLOYEES, employee_id="E1"))
        os.utime(file, (when, when))

    land = lambda: land_incremental(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    rows = lambda: read_landed_incremental(spark, str(tmp_path / "out"))["hris_employees"].count()
    deliver("a", 1_700_000_000)
    deliver("b", 1_700_000_000)
    land()
    assert rows() == 1
    deliver("c", 1_700_000_000)
    deliver("d", 1_700_086_400)
    land()
    assert rows() == 2
