"""Reading catalog CSV exports, the named external table, the stored view and the extract."""

import os

from pyspark.sql import functions as F

from tremorlake.operators.stats import region_year_stats
from tremorlake.plans import batch
from tremorlake.schemas import CATALOG_COLUMNS
from tremorlake.sources.catalog_csv import read_catalog_csv, register_catalog_table
from tremorlake.sources.stored import overwrite_table


def _line(fields):
    return ",".join("" if f is None else '"' + f.replace('"', '""') + '"' for f in fields)


def _row(event_time, mag, place):
    row = [None] * 22
    row[0], row[4], row[13] = event_time, mag, place
    return row


def _write_exports(folder):
    # Made-up export files: one header line each, every field quoted, inner quotes doubled.
    os.makedirs(folder)
    header = _line(["time"] + CATALOG_COLUMNS[1:])
    files = {
        "quakes_2019_00000.csv": [
            _row("2019-01-05T10:00:00.000Z", "4.0", '10 km N of "Alpha", Indonesia'),
            ["time"] + CATALOG_COLUMNS[1:],
            _row("2019-06-01T00:00:00.000Z", "5.0", "Beta,Indonesia"),
        ],
        "quakes_2020_00000.csv": [
            _row("2020-02-01T00:00:00.000Z", None, "Gamma, Chile"),
            _row("2020-02-02T00:00:00.000Z", "6.5", "Gamma, Chile"),
        ],
    }
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join([header] + [_line(r) for r in rows]) + "\n")


def test_scan_skips_only_each_files_first_line(spark, tmp_path):
    folder = str(tmp_path / "exports")
    _write_exports(folder)
    df = read_catalog_csv(spark, folder)
    assert df.columns == CATALOG_COLUMNS + ["file_name"]
    rows = df.collect()
    assert len(rows) == 5
    assert {r.file_name for r in rows} == {"quakes_2019_00000.csv", "quakes_2020_00000.csv"}
    assert sum(r.event_time == "time" for r in rows) == 1
    assert any(r.place == '10 km N of "Alpha", Indonesia' for r in rows)
    assert sum(r.mag is None for r in rows) == 1
    view = {(r.region, r.year): r.num_quakes for r in region_year_stats(df).collect()}
    assert view == {("Indonesia", "2019"): 2, ("Chile", "2020"): 1}


def test_external_table_reads_the_same_rows_by_name(spark, tmp_path):
    folder = str(tmp_path / "exports")
    _write_exports(folder)
    by_name = register_catalog_table(spark, "made_up_raw", folder)
    by_sql = spark.sql("SELECT * FROM made_up_raw")
    direct = read_catalog_csv(spark, folder, with_file_name=False)
    assert sorted(map(tuple, by_name.collect())) == sorted(map(tuple, direct.collect()))
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, direct.collect()))


def test_overwrite_leaves_only_the_latest_view(spark, scratch):
    a = spark.createDataFrame([("A", "2019", 1, 1.0, 1.0, 0)], "region string, year string, num_quakes bigint, avg_mag double, max_mag double, num_strong_quakes bigint")
    b = spark.createDataFrame([("B", "2020", 2, 2.0, 2.0, 0)], a.schema)
    root = f"{scratch}/view"
    overwrite_table(a, "made_up_view", root)
    overwrite_table(a, "made_up_view", root)
    assert spark.table("made_up_view").count() == 1
    overwrite_table(b, "made_up_view", root)
    assert [tuple(r) for r in spark.table("made_up_view").collect()] == [tuple(b.first())]
    assert spark.sql("SELECT count(*) FROM made_up_view").first()[0] == 1


def test_yearly_extract_writes_one_folder_per_year(spark, sf01):
    out = batch.yearly_extract(spark, sf01)
    years = {r.year for r in out.select("year").distinct().collect()}
    assert years <= {str(y) for y in range(2015, 2025)}
    assert dict(out.schema.fields and [(f.name, f.dataType.simpleString()) for f in out.schema.fields])["year"] == "string"
    assert out.where(F.col("mag").try_cast("double") < 4.0).count() == 0


def test_batch_layer_job_twice_keeps_one_copy(spark, tmp_path, scratch, capsys):
    folder = str(tmp_path / "exports")
    _write_exports(folder)
    first = batch.batch_layer_job(spark, folder, table_name="made_up_batch_view", table_root=f"{scratch}/v")
    second = batch.batch_layer_job(spark, folder, table_name="made_up_batch_view", table_root=f"{scratch}/v")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert spark.table("made_up_batch_view").count() == 2
    shown = capsys.readouterr().out
    assert "Indonesia" in shown and "Chile" in shown


def test_multi_line_reads_quoted_line_breaks(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    header = _line(["time"] + CATALOG_COLUMNS[1:])
    # A made-up export line whose quoted place spans two lines.
    row = _line(_row("2021-05-05T00:00:00.000Z", "5.1", "Near the coast,\nSouth Isle"))
    (folder / "quakes_2021_00000.csv").write_text(header + "\n" + row + "\n", encoding="utf-8")
    whole = read_catalog_csv(spark, str(folder), multi_line=True).collect()
    assert len(whole) == 1 and whole[0].place == "Near the coast,\nSouth Isle"
    view = region_year_stats(read_catalog_csv(spark, str(folder), multi_line=True)).collect()
    assert [(r.region, r.year, r.num_strong_quakes) for r in view] == [("South Isle", "2021", 1)]
