"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimbook.errors import ClaimbookError
from claimbook.queries import streams
from claimbook.sources.tables import read_stream
from claimbook.streaming.intake import ArchiveIngest, ClaimLoad
from claimbook.streaming.registry import RegistryState
from claimbook.streaming.tables import UpsertTable
from tests import awkward, by_hand
from tests.compare import assert_matches_sql, assert_same_rows

FEEDS = ("despesas", "operadora_updates", "statement_lines", "statement_archives")
N_INPUT_BATCHES = 3


class OutOfOrderSource:
    """File source that delivers the edge-case tables in shuffled batches with decreasing modification times."""

    def __init__(self, data_dir: Path):
        data_dir.mkdir()
        self.tables = awkward.tables()
        self.data_dir = awkward.write_tables(
            data_dir, {"operadoras": self.tables["operadoras"]}
        )
        for name in FEEDS:
            random.Random(1).shuffle(self.tables[name])
            (data_dir / f"{name}.parquet").mkdir()

    def deliver(self, batch_index: int) -> None:
        for name in FEEDS:
            batch = awkward.make_arrow_table(
                name, self.tables[name][batch_index::N_INPUT_BATCHES]
            )
            staging_path = Path(self.data_dir, "incoming")
            pq.write_table(batch, staging_path)
            mtime = (awkward.NEW_YEAR - timedelta(days=100 * batch_index)).timestamp()
            os.utime(staging_path, (mtime, mtime))
            staging_path.rename(f"{self.data_dir}/{name}.parquet/{batch_index}.parquet")


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash right after the job writes its tables."""
    for file in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize(
    ("query", "last_table"),
    [
        (streams.stream_claim_load, None),
        (streams.stream_expense_summary, "summary"),
        (streams.stream_top_states, "ranking"),
        (streams.stream_registry_state, "providers"),
        (streams.stream_arrival_windows, "windows"),
        (streams.stream_filing_sessions, "spans"),
        (streams.stream_withdrawn_filings, "alerts"),
    ],
)
def test_job_handles_restarts_and_out_of_order_data(
    spark, tmp_path, configure, stop_before_publishing, query, last_table
):
    configure({"spark.sql.shuffle.partitions": "2"})
    source = OutOfOrderSource(tmp_path / "data")
    output_dir = tmp_path / "job"
    sql = getattr(streams, f"{query.__name__.upper()}_SQL")

    def run_and_check():
        assert_matches_sql(
            query(spark, source.data_dir, str(output_dir)), sql, source.data_dir
        )

    source.deliver(0)
    run_and_check()
    source.deliver(1)
    if last_table:
        with stop_before_publishing(last_table):
            run_and_check()
    run_and_check()
    delete_checkpoint_commit(output_dir, 1)
    source.deliver(2)
    run_and_check()
    run_and_check()


def test_each_archive_is_loaded_exactly_once(spark, awkward_dir, tmp_path):
    source = OutOfOrderSource(tmp_path / "data")
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    archives_df = read_stream(
        spark, source.data_dir, "statement_archives", files_per_batch=1
    )
    source.deliver(0)
    job.catch_up(archives_df)
    delete_checkpoint_commit(tmp_path / "job", 0)
    source.deliver(1)
    source.deliver(2)
    assert job.catch_up(archives_df).count() == len(source.tables["statement_archives"])
    claims_df = job.claims().select(
        "file_path", "arquivo_origem", "registro", "descricao", "valor"
    )
    assert_same_rows(
        claims_df, by_hand.claims(by_hand.read_archived_statements(awkward_dir))
    )


def test_duplicate_lines_do_not_skew_stateful_deduplication(spark, tmp_path):
    line = ("a.csv", 1, awkward.NEW_YEAR, 2023, "1T", "7", None, "Evento", "1,00", None)
    data_dir = awkward.write_tables(tmp_path, {"statement_lines": [line] * 50_000})
    job = ClaimLoad(spark, str(tmp_path / "job"))
    query = job.start(read_stream(spark, data_dir, "statement_lines"))
    query.awaitTermination()
    assert_same_rows(job.result(), [(7, 2023, "1T", 1, 1.0)])
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 50
    )


def test_running_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    source = OutOfOrderSource(tmp_path / "data")
    job = RegistryState(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    query = job.start(
        read_stream(spark, source.data_dir, "operadora_updates"),
        every="200 milliseconds",
    )
    try:
        for batch_index in range(2):
            source.deliver(batch_index)
            # The first call can return early if a file listing started just before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_matches_sql(
                job.result(), streams.STREAM_REGISTRY_STATE_SQL, source.data_dir
            )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_upsert_table_compacts_and_rejects_mismatched_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimbook.streaming.tables.BATCHES_PER_COMPACTION", 2)
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, None: 1, 9: 1}, {1: 2, 2: 2}, {None: 3}, {2: None}]
    ):
        table.write(spark.createDataFrame(list(changes.items()), schema), batch_id)
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    with pytest.raises(ClaimbookError):
        table.write(table.read(), 0)
