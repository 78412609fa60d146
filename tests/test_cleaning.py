"""Raw-file parsing, discovery, audit and the incremental cleaning job."""

import os
import tempfile

import pytest

from cardwatch.plans import cleaning
from cardwatch.sources import raw_files
from cardwatch.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches, duckdb_result

CASES = [
    (cleaning.parse_transaction_lines, cleaning.PARSE_TRANSACTION_LINES_SQL),
    (cleaning.discover_inputs, cleaning.DISCOVER_INPUTS_SQL),
    (cleaning.pending_inputs, cleaning.PENDING_INPUTS_SQL),
    (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches(job(spark, folder), sql, folder)


def test_clean_daily_files_is_incremental(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="clean-")
    first = cleaning.clean_daily_files(spark, sf001, out_dir)
    n = assert_matches(first, cleaning.CLEAN_DAILY_FILES_SQL, sf001)
    assert n > 0
    written = spark.read.parquet(os.path.join(out_dir, "data")).count()
    assert written == n
    audit = spark.read.parquet(os.path.join(out_dir, "audit"))
    pending = duckdb_result(cleaning.PENDING_INPUTS_SQL, sf001)
    assert audit.count() == len(pending)
    # A second run finds everything written and writes nothing more.
    again = cleaning.clean_daily_files(spark, sf001, out_dir)
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(out_dir, "data")).count() == written


def test_clean_partial_rerun_writes_only_the_rest(spark, sf001):
    lines = read_table(spark, sf001, "tx_files")
    listed = read_table(spark, sf001, "clean_outputs")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    out_dir = tempfile.mkdtemp(prefix="clean-")
    # A run that stopped after the first half of the files.
    half = lines.where(lines.file_path.isin(files[: len(files) // 2]))
    first = cleaning.run_clean_daily_files(spark, half, listed, out_dir).count()
    rest = cleaning.run_clean_daily_files(spark, lines, listed, out_dir)
    rest_files = {r[0] for r in rest.select("file_path").distinct().collect()}
    assert not rest_files & set(files[: len(files) // 2])
    total = spark.read.parquet(os.path.join(out_dir, "data")).count()
    assert total == first + rest.count()


def test_cleans_text_files_and_an_idle_rerun_writes_nothing(spark, tmp_path):
    feed = tmp_path / "landing" / "feed-001"
    feed.mkdir(parents=True)
    # Made-up transactions.
    (feed / "2024-03-02.txt").write_text(
        "# id,time,customer,terminal,amount,seconds,days,fraud,scenario\n"
        "11,2024-03-02 10:00:00,5,7,12.5,122400,1,0,0\n"
        "11,2024-03-02 10:00:00,5,7,12.5,122400,1,0,0\n"
        "12,2024-03-02 11:00:00,5,,9.0,126000,1,0,0\n"
    )
    lines = raw_files.read_raw_lines(spark, f"{tmp_path}/landing/*/*.txt")
    listed = spark.createDataFrame([], "path string")
    out = tmp_path / "clean"
    first = cleaning.run_clean_daily_files(spark, lines, listed, str(out))
    assert [r["transaction_id"] for r in first.collect()] == [11]
    before = sorted(out.rglob("*"))
    again = cleaning.run_clean_daily_files(spark, lines, listed, str(out))
    assert again.isEmpty() and again.columns == first.columns and sorted(out.rglob("*")) == before


def test_text_files_are_read_only_while_pending(spark, tmp_path):
    feed, out = tmp_path / "landing" / "feed-001", str(tmp_path / "clean")
    feed.mkdir(parents=True)
    listed = spark.createDataFrame([("/clean/tx/feed-001/2024-03-01.parquet",)], "path string")
    # Made-up transactions; the first day is cleaned already.
    for day in (1, 2):
        (feed / f"2024-03-0{day}.txt").write_text(f"# header\n{day},2024-03-0{day} 10:00:00,5,7,12.5,0,0,0,0\n")
    run = lambda: cleaning.run_clean_text_files(spark, str(tmp_path / "landing"), listed, out)
    assert [r["transaction_id"] for r in run().collect()] == [2]
    (feed / "2024-03-02.txt").write_text("changed after it was cleaned\n")
    (feed / "2024-03-03.txt").write_text("3,2024-03-03 10:00:00,5,7,12.5,0,0,0,0\n")
    assert [r["transaction_id"] for r in run().collect()] == [3]
    before = sorted((tmp_path / "clean").rglob("*"))
    assert run().isEmpty() and sorted((tmp_path / "clean").rglob("*")) == before
    written = spark.read.parquet(f"{out}/data").select("transaction_id").collect()
    assert sorted(r[0] for r in written) == [2, 3]
