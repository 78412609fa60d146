"""The merged transaction history: same result in any order of arrival, and only changed days written."""

import glob

import pytest

from cardwatch.plans import history
from tests.conftest import data_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale):
    folder = data_dir(scale)
    merged = history.merge_transaction_history(spark, folder)
    assert assert_matches(merged, history.MERGE_TRANSACTION_HISTORY_SQL, folder) > 0


# Made-up files: transaction 1 comes late with an earlier time on another day, transaction 2 twice.
FILES = {
    "/in/feed-000/2024-03-01.txt": ["# header", "1,2024-03-01 10:00:00,5,7,1.50,36000,0,0,0"],
    "/in/feed-001/2024-03-02.txt": ["2,2024-03-02 10:00:00,5,7,2.50,122400,1,0,0", "3,2024-03-02 10:00:00,,7,2.50,1,1,0,0"],
    "/in/feed-000/2024-03-03.txt": ["1,2024-02-29 09:00:00,5,7,1.50,1,0,0,0", "2,2024-03-02 11:00:00,5,7,2.50,1,1,0,0"],
}
EXPECTED = [("2024-02-29", 1), ("2024-03-02", 2)]


def _lines(spark, names):
    return spark.createDataFrame(
        [(name, i, line) for name in names for i, line in enumerate(FILES[name])], "file_path string, line_no int, line string"
    )


def _held(spark, folder):
    return sorted((str(r["tx_date"]), r["transaction_id"]) for r in history.read_history(spark, folder).collect())


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_order_of_arrival_does_not_matter(spark, tmp_path, order):
    names = list(FILES)
    for i in order:
        history.merge_files(spark, _lines(spark, [names[i]]), str(tmp_path))
    assert _held(spark, str(tmp_path)) == EXPECTED


def test_only_changed_days_are_written_and_files_are_merged_once(spark, tmp_path):
    folder = str(tmp_path)
    history.merge_files(spark, _lines(spark, FILES), folder, days_per_merge=1)
    assert _held(spark, folder) == EXPECTED
    written = sorted(p.rsplit("tx_date=", 1)[1] for p in glob.glob(f"{folder}/rows/*/tx_date=*"))
    # The last merge moves transaction 1 and leaves 2024-03-02 alone, as its copy of transaction 2 loses.
    assert written == ["2024-02-29", "2024-03-01", "2024-03-02"]
    before = sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    history.merge_files(spark, _lines(spark, FILES), folder)
    assert sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True)) == before


def test_an_unfinished_merge_is_not_seen(spark, tmp_path):
    folder = str(tmp_path)
    assert _held(spark, folder) == []
    history.merge_files(spark, _lines(spark, FILES), folder)
    rows = history.read_history(spark, folder)
    # Rows of a merge that stopped before its entry in the changes.
    rows.write.partitionBy("tx_date").parquet(f"{folder}/rows/version=v-stopped")
    assert _held(spark, folder) == EXPECTED
    assert history.merge_rows(spark, rows, folder) == []
