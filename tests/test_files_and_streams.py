"""File round trips, early failure on missing tables, and stream restarts."""

import csv
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from marquee.catalog import CORE_TABLES, SCHEMAS, TITLE_BASICS, Catalog
from marquee.plans import export, titles
from marquee.sources import catalog_io, workspace
from marquee.sources.delimited import read_csv, read_tsv, write_csv, write_tsv
from marquee.streaming import alerts, feeds
from tests.conftest import rows_of

N = "\\N"


def test_tsv_scan_binds_by_position_and_keeps_rows(spark, tmp_path):
    folder = tmp_path / "titles"
    folder.mkdir()
    # Made-up dump lines: a good row, a bad year, a short line, a long line,
    # an unbalanced quote and the missing marker in text and number cells.
    lines = [
        "id\ttype\tmain\toriginal\tadult\tyear\tend\truntime\tgenres",
        "tt1\tmovie\tQuiet\tCalme\t0\t2001\t\\N\t90.5\tDrama",
        "tt2\tmovie\tBad\tYear\t0\tabc\t\\N\t80\t\\N",
        "tt3\tshort\tCut\tShort\t1",
        "tt4\tmovie\tLong\tLine\t0\t1999\t\\N\t70\tComedy\tx\tx",
        'tt5\tmovie\t"Open quote\tOQ\t0\t2005\t\\N\t60\tDrama',
        "tt6\tmovie\t\tEmpty\t0\t2006\t\\N\t\\N\t",
    ]
    (folder / "part-0.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = rows_of(read_tsv(spark, str(folder), TITLE_BASICS))
    assert got == [
        ("tt1", "movie", "Quiet", "Calme", 0, 2001, None, 90.5, "Drama"),
        ("tt2", "movie", "Bad", "Year", 0, None, None, 80.0, N),
        ("tt3", "short", "Cut", "Short", 1, None, None, None, None),
        ("tt4", "movie", "Long", "Line", 0, 1999, None, 70.0, "Comedy"),
        ("tt5", "movie", '"Open quote', "OQ", 0, 2005, None, 60.0, "Drama"),
        ("tt6", "movie", "", "Empty", 0, 2006, None, None, ""),
    ]


def test_tsv_round_trip_of_a_catalogue_table(spark, data_dir, tmp_path):
    src = Catalog.from_parquet(spark, f"{data_dir}/sf0.001").title_basics
    write_tsv(src, str(tmp_path / "tb"))
    back = read_tsv(spark, str(tmp_path / "tb"), TITLE_BASICS)
    strings = [f.name for f in TITLE_BASICS.fields if f.dataType.simpleString() == "string"]
    expected = src.select(*[F.coalesce(F.col(c), F.lit(N)).alias(c) if c in strings else F.col(c) for c in src.columns])
    assert sorted(map(str, rows_of(back))) == sorted(map(str, rows_of(expected)))


def test_csv_sink_round_trip_and_overwrite(spark, tmp_path):
    rows = [
        ("plain", 1.5, 90.0, 10),
        ("comma, inside", 2.0, None, 20),
        ('quote " inside', 3.0, 61.0, None),
        ("line\nbreak", 4.0, 62.0, 40),
        ("  padded  ", 5.0, 63.0, 50),
        ("", 6.0, 64.0, 60),
        (None, 7.0, 65.0, 70),
        ("Юнікод 漢字", 8.0, 66.0, 80),
    ]
    df = spark.createDataFrame(rows, "Title string, averageRating double, runtimeMinutes double, numVotes int")
    target = str(tmp_path / "report")
    write_csv(df.limit(2), target)
    write_csv(df, target)
    back = read_csv(spark, target, df.schema)
    assert sorted(map(str, rows_of(back))) == sorted(map(str, rows))
    with open(next(p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "Title,averageRating,runtimeMinutes,numVotes"


def test_missing_table_fails_before_any_output(spark, data_dir, tmp_path):
    for name in CORE_TABLES[:-1]:
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        catalog_io.load_parquet_catalog(spark, str(tmp_path))


def test_tsv_catalog_loads_every_table(spark, data_dir, tmp_path):
    cat = Catalog.from_parquet(spark, f"{data_dir}/sf0.001")
    for name in CORE_TABLES:
        write_tsv(cat[name], str(tmp_path / f"{name}.tsv"))
    loaded = catalog_io.load_tsv_catalog(spark, str(tmp_path))
    counts = {r[0]: r[2] for r in rows_of(catalog_io.column_profile(loaded))}
    assert counts == {name: cat[name].count() for name in CORE_TABLES}
    assert loaded.akas.schema == SCHEMAS["akas"]


def test_command_line_exports_reports_from_tsv_dumps(spark, data_dir, tmp_path, capsys):
    from marquee.__main__ import main
    from marquee.testing import normalise

    cat = Catalog.from_parquet(spark, f"{data_dir}/sf0.001")
    for name in CORE_TABLES:
        write_tsv(cat[name], str(tmp_path / "dumps" / f"{name}.tsv"))
    out = str(tmp_path / "reports")
    names = ["popular_movies", "average_rate_per_genre"]
    assert main(["export", "--tables", str(tmp_path / "dumps"), "--out", out, "--reports", ",".join(names)]) == 0
    assert sorted(os.listdir(out)) == sorted(names)
    for name in names:
        report = export.REPORTS[name](cat)
        back = read_csv(spark, f"{out}/{name}", report.schema)
        assert normalise(rows_of(back)) == normalise(rows_of(report))
    assert main(["export", "--tables", str(tmp_path / "dumps"), "--out", out, "--reports", "no_such"]) == 2
    capsys.readouterr()


def test_batch_export_counts_null_rows_of_one_column_reports(spark, tmp_path):
    from tests.conftest import make_catalog

    # Made-up localised titles: a NULL title is an empty line in the CSV file.
    akas = [("tt1", 1, None, "UA", "\\N", "\\N", "\\N", 0), ("tt2", 1, "Назва", "UA", "\\N", "\\N", "\\N", 0)]
    cat = make_catalog(spark, akas=akas)
    counts = dict(rows_of(export.report_batch_export(cat, out_dir=str(tmp_path / "reports"))))
    assert counts["titles_available_in_ukraine"] == 2
    assert counts == {name: report(cat).count() for name, report in export.REPORTS.items()}


def test_batch_export_writes_one_folder_per_report_and_reruns_cleanly(spark, data_dir, tmp_path):
    cat = Catalog.from_parquet(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "reports")
    first = dict(rows_of(export.report_batch_export(cat, out_dir=out)))
    second = dict(rows_of(export.report_batch_export(cat, out_dir=out)))
    assert first == second and len(first) == 24
    assert sorted(os.listdir(out)) == sorted(export.REPORTS)
    assert first["popular_movies"] == titles.popular_movies(cat).count()
    # The report's order holds across its part files taken in name order.
    names = []
    for part in sorted(glob.glob(f"{out}/titles_available_in_ukraine/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as f:
            names += [row[0] if row else None for row in list(csv.reader(f))[1:]]
    assert len(names) == first["titles_available_in_ukraine"]
    assert names == sorted(names, key=lambda x: (x is not None, x or ""))


def test_normalised_tables_have_arrays_and_no_markers(spark, data_dir, tmp_path):
    out = str(tmp_path / "clean")
    summary = dict((r[0], (r[1], r[2])) for r in rows_of(catalog_io.catalog_normalize(spark, f"{data_dir}/odd", out_dir=out)))
    assert all(rows_out <= rows_in for rows_in, rows_out in summary.values())
    crew = spark.read.parquet(f"{out}/crew")
    assert crew.schema["directors"].dataType.simpleString() == "array<string>"
    assert crew.where(F.array_contains("directors", N) | F.array_contains("directors", "")).count() == 0
    tb = spark.read.parquet(f"{out}/title_basics")
    assert tb.where((F.col("primaryTitle") == N) | (F.col("primaryTitle") == "")).count() == 0
    assert tb.count() == tb.distinct().count()


CHANGES = "changeId bigint, tconst string, averageRating double, numVotes int, changedAt timestamp, loadedAt timestamp"


def _feed(spark, folder, rows, mode="overwrite"):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode(mode).parquet(f"{folder}/rating_changes.parquet")


def test_streams_resume_without_repeats_or_gaps(spark, tmp_path):
    from datetime import datetime

    feed_dir, out = str(tmp_path / "feed"), str(tmp_path / "out")
    t = datetime
    first = [
        (1, "tt1", 5.0, 10, t(2026, 1, 1, 10), t(2026, 1, 1, 10, 1)),
        (2, "tt1", 6.0, 20, t(2026, 1, 1, 12), t(2026, 1, 1, 12, 1)),
        (2, "tt1", 6.0, 20, t(2026, 1, 1, 12), t(2026, 1, 1, 12, 1)),
    ]
    _feed(spark, feed_dir, first)
    dedup = feeds.rating_changes_dedup(spark, feed_dir, out_dir=f"{out}/dedup")
    current = feeds.ratings_current_stream(spark, feed_dir, out_dir=f"{out}/current")
    assert sorted(r[0] for r in dedup.collect()) == [1, 2]
    assert rows_of(current.select("tconst", "numVotes")) == [("tt1", 20)]
    # A later file: a redelivered copy, a late but older change and a newer one.
    second = [
        (2, "tt1", 6.0, 20, t(2026, 1, 1, 12), t(2026, 1, 1, 12, 1)),
        (3, "tt1", 4.0, 5, t(2026, 1, 1, 9), t(2026, 1, 3, 9)),
        (4, "tt2", 7.0, 9, t(2026, 1, 3, 8), t(2026, 1, 3, 8, 1)),
    ]
    _feed(spark, feed_dir, second, mode="append")
    dedup = feeds.rating_changes_dedup(spark, feed_dir, out_dir=f"{out}/dedup")
    current = feeds.ratings_current_stream(spark, feed_dir, out_dir=f"{out}/current")
    assert sorted(r[0] for r in dedup.collect()) == [1, 2, 3, 4]
    assert sorted(rows_of(current.select("tconst", "numVotes", "changeId"))) == [("tt1", 20, 2), ("tt2", 9, 4)]
    late = rows_of(feeds.rating_changes_late_rows(spark, feed_dir).select("changeId", "behind_seconds"))
    assert late == [(3, 47 * 3600)]


@pytest.mark.parametrize("chunk_seconds", [3600, 600, 60])
def test_bursts_split_only_on_gaps_longer_than_thirty_minutes(spark, tmp_path, chunk_seconds):
    from datetime import datetime, timedelta

    # Chunks shorter than the gap make bursts span several chunks, some empty.
    base = datetime(2026, 2, 1, 8)
    offsets = [0, 30, 61, 62, 200]
    rows = [(i, "tt1", 5.0, 1, base + timedelta(minutes=m), base + timedelta(minutes=m, seconds=5)) for i, m in enumerate(offsets)]
    _feed(spark, str(tmp_path), rows)
    changes = spark.read.parquet(f"{tmp_path}/rating_changes.parquet")
    out = sorted(rows_of(feeds.bursts_of(changes, chunk_seconds=chunk_seconds)))
    assert sorted(rows_of(feeds.rating_change_bursts(spark, str(tmp_path)))) == out
    assert [(r[1], r[3]) for r in out] == [
        (base, 2),
        (base + timedelta(minutes=61), 2),
        (base + timedelta(minutes=200), 1),
    ]
    assert out[0][2] == base + timedelta(minutes=60)


@pytest.mark.parametrize("cuts", [[], [33], [10, 11, 60, 61]])
def test_bursts_and_late_rows_dont_depend_on_batches_and_restarts(spark, tmp_path, cuts):
    from datetime import datetime, timedelta

    import numpy as np

    # Made-up changes over two weeks, many of them late, some arriving at one instant.
    rng = np.random.default_rng(8)
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(90):
        arrived = start + timedelta(hours=4 * (i // 2))
        changed = arrived - timedelta(minutes=int(rng.choice([0, 1, 30, 45, 200, 4000])))
        rows += [(i, f"tt{i % 3}", 5.0, 1, changed, arrived)] * (2 if i % 10 == 0 else 1)
    out, folder = str(tmp_path / "out"), str(tmp_path / "feed")
    for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        _feed(spark, folder, rows[a:b], mode="append")
        bursts = rows_of(feeds.rating_change_bursts(spark, folder, out_dir=f"{out}/bursts"))
        found = feeds.rating_changes_late_rows(spark, folder, out_dir=f"{out}/late")
        assert found.columns == ["changeId", "tconst", "changedAt", "loadedAt", "behind_seconds"]
        late = rows_of(found)
        seen = sorted(set(rows[:b]))
        want = []
        for title in ("tt0", "tt1", "tt2"):
            times = sorted(r[4] for r in seen if r[1] == title)
            groups = [[t] for t in times[:1]]
            for before, t in zip(times, times[1:], strict=False):
                groups.append([t]) if t - before > timedelta(minutes=30) else groups[-1].append(t)
            want += [(title, g[0], g[-1] + timedelta(minutes=30), len(g)) for g in groups]
        assert sorted(bursts) == sorted(want)
        newest = {r: max((o[4] for o in seen if o[5] < r[5]), default=r[4]) for r in seen}
        flagged = [(r[0], int((m - r[4]).total_seconds())) for r, m in newest.items() if m - r[4] > timedelta(hours=2)]
        assert sorted((r[0], r[4]) for r in late) == sorted(flagged) and flagged


STREAMS = [
    feeds.credit_counts_stream,
    feeds.rating_changes_hourly_stream,
    feeds.genre_change_counts_stream,
    feeds.ratings_current_stream,
    feeds.genre_change_counts_hourly,
    feeds.rating_change_bursts,
    feeds.rating_changes_dedup,
    alerts.rating_jump_alerts,
]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_files_that_wait_together_are_one_batch_in_any_order(spark, tmp_path, job):
    from datetime import datetime, timedelta

    from tests.conftest import make_catalog

    # Made-up changes of eight weeks, a file for each week, of which the newest was written first.
    start = datetime(2026, 1, 1)
    rows = [(i, f"tt{i % 2}", 5.0 + i % 3 * 2, i, start + timedelta(days=i), start + timedelta(days=i, hours=1)) for i in range(56)]
    titles = [(f"tt{i}", "movie", "A", "A", 0, 2000, None, 90.0, "Drama,Comedy") for i in range(2)]
    credits = [(f"tt{i % 2}", i, f"nm{i % 3}", "actor", N, N) for i in range(24)]
    tables = make_catalog(spark, title_basics=titles, principals=credits, ratings=[("tt0", 5.0, 9)])
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for folder, parts in ((one, 1), (many, 8)):
        for name in CORE_TABLES:
            tables[name].repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    _feed(spark, one, rows)
    for week in reversed(range(8)):
        _feed(spark, many, rows[week * 7 : week * 7 + 7], mode="append")
    found = rows_of(job(spark, many, out_dir=str(tmp_path / "out")))
    assert sorted(found) == sorted(rows_of(job(spark, one))) and found
    batches = [p for p in os.listdir(tmp_path / "out" / "_checkpoint" / "commits") if p.isdigit()]
    assert len(batches) <= 2  # the second has no rows, it only moves the watermark


def test_only_working_tables_are_discarded(spark, tmp_path):
    rows = spark.range(3)
    rows.write.parquet(str(tmp_path / "kept"))
    kept, made = spark.read.parquet(str(tmp_path / "kept")), workspace.written(rows, "made")
    folder = made.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    workspace.discard(kept, made)
    assert kept.count() == 3
    assert not os.path.exists(folder)


def test_state_is_cut_by_cores_and_settings_come_back(spark, tmp_path):
    from datetime import datetime

    # One made-up change is enough: every part of the state has its own folder.
    folder, out, name = str(tmp_path / "feed"), tmp_path / "out", feeds.PARTITIONS
    _feed(spark, folder, [(1, "tt1", 5.0, 1, datetime(2026, 1, 1), datetime(2026, 1, 2))])
    most, before = 2 * spark.sparkContext.defaultParallelism, spark.conf.get(name)
    spark.conf.set(name, most + 5)
    try:
        assert feeds.ratings_current_stream(spark, folder, out_dir=str(out)).count() == 1
        assert spark.conf.get(name) == str(most + 5)
    finally:
        spark.conf.set(name, before)
    parts = [p for p in os.listdir(out / "_checkpoint" / "state" / "0") if p.isdigit()]
    assert len(parts) == most


def test_state_stays_on_disk_after_a_stream_with_its_own_batch_writer(spark, tmp_path):
    from datetime import datetime

    # One made-up change; the first stream leaves the session of its batch active.
    folder, out = str(tmp_path / "feed"), tmp_path / "out"
    _feed(spark, folder, [(1, "tt1", 5.0, 1, datetime(2026, 1, 1), datetime(2026, 1, 2))])
    feeds.ratings_current_stream(spark, folder)
    assert feeds.rating_changes_dedup(spark, folder, out_dir=str(out)).count() == 1
    offsets = (out / "_checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets
