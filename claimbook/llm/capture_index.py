"""A globally sorted index of the captures in WARC archives, built with an external merge sort.

Each task that reads an archive sorts its captures into runs by URL key and timestamp. The runs are range-partitioned
into partitions of bounded size, and each task merges its segment of every run with a loser tree. Partition boundaries
may split a URL's history, so a heavily captured URL is merged across many tasks.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimbook.llm.warc import (
    EPOCH,
    Record,
    iter_file_names,
    repartition_by_file,
    read_records,
)
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import INDEX, SLICE, slice_offsets
from claimbook.scratch import stage

# Maximum captures per sorted run, and average captures per range partition.
RUN_ROWS = 100_000
RANGE_ROWS = 100_000

# Page ID, file and offset are tiebreakers that guarantee a total order. Null page IDs sort first.
_SORT_COLUMNS = ["url_key", "micros", "page_order", "file", "offset"]
_ENTRY_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "micros": pa.int64(),
        "page_order": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """The key under which a URL is sorted, such as ``com,example)/a?x=1&y=2``.

    It ignores letter case, scheme, user, ``www.``, a default port, a closing slash, the order of the query's
    parameters and the fragment. Anything that is not a URL with a host is its own key, in lower case.
    """
    url_match = _URL.fullmatch(url := url.lower())
    if url_match is None:
        return url
    scheme, host, port, path, query = url_match.groups("")
    key = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    key += f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    return f"{key}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs, using one comparison per tree level for each item. Ties go to the earlier run."""
    k = len(runs)
    cursors = [iter(run) for run in runs]

    def read_next(run: int) -> tuple[bool, T | None, int]:
        for item in cursors[run]:
            return False, item, run
        return True, None, run

    # Run r is leaf k + r. Each internal node stores the loser of its comparison and propagates the winner.
    winners = [None] * k + [read_next(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        winner, node = read_next(run), (k + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run = winner


def build_sorted_runs(manifest_df: DataFrame) -> DataFrame:
    """Return one index entry per archive record, with its ``run`` ID and its position in that run (``place``)."""

    def read_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            _build_index_entry(file, record)
            for file in iter_file_names(batches)
            for record in read_records(file)
        )
        for run_id, chunk in enumerate(
            batched(entries, RUN_ROWS), TaskContext.get().partitionId() << 32
        ):
            batch = pa.record_batch(
                list(map(list, zip(*sorted(chunk)))), schema=_ENTRY_SCHEMA
            )
            yield batch.append_column("run", np.full(len(chunk), run_id)).append_column(
                "place", np.arange(len(chunk))
            )

    schema = from_arrow_schema(_ENTRY_SCHEMA).add("run", "long").add("place", "long")
    return repartition_by_file(manifest_df).mapInArrow(read_sorted_runs, schema)


def merge_runs(runs_df: DataFrame) -> DataFrame:
    """Merge materialized runs. ``slice`` and ``index_in_slice`` define the global order, and ``capture_no`` numbers
    the captures of each URL key within a slice."""
    n_ranges = max(
        math.ceil(runs_df.count() / RANGE_ROWS),
        runs_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = runs_df.repartitionByRange(
        n_ranges, *_SORT_COLUMNS
    ).sortWithinPartitions("run", "place")
    schema = (
        from_arrow_schema(_ENTRY_SCHEMA)
        .add(SLICE, "long")
        .add(INDEX, "long")
        .add("capture_no", "long")
    )
    return stage(partitioned_df.mapInArrow(_merge_range, schema))


def build_capture_histories(manifest_df: DataFrame) -> DataFrame:
    """Return every archive record with a 1-based ``capture_no`` per ``url_key``, ordered by ``captured_at``.

    Ties are broken by page ID. Each row also includes the ``record_type``, the referenced page (``refers_to``), the
    digest and size of the full payload, and the record's ``file``, ``offset`` and ``length``. Sort by ``slice`` and
    ``index_in_slice`` to get the global index order. An empty manifest produces no rows.
    """
    index_df = merge_runs(stage(build_sorted_runs(manifest_df)))
    # At most one URL history per slice continues from an earlier slice.
    offsets_df = (
        slice_offsets(index_df, "url_key").where(F.col("n_before") > 0).drop("n_rows")
    )
    histories_df = join_skew_aware(
        index_df, offsets_df, ["url_key", SLICE], "left"
    ).withColumns(
        {
            "capture_no": F.col("capture_no") + F.coalesce("n_before", F.lit(0)),
            "captured_at": F.timestamp_micros("micros"),
        }
    )
    return histories_df.drop("n_before", "micros", "page_order")


def _build_index_entry(file: str, record: Record) -> tuple:
    url = record.headers["warc-target-uri"]
    record_type = record.headers["warc-type"]
    page_id = record.page_id()
    return (
        url_key(url),
        (datetime.fromisoformat(record.headers["warc-date"]) - EPOCH)
        // timedelta(microseconds=1),
        -(1 << 63) if page_id is None else page_id,
        file,
        record.offset,
        record.length,
        url,
        page_id,
        record_type,
        record.page_id("warc-refers-to-page-id"),
        record.payload_digest(),
        (
            len(record.payload)
            if record_type == "response"
            else int(record.http_headers["content-length"])
        ),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches)
    sort_keys = list(
        zip(*(entries[name].to_pylist() for name in _SORT_COLUMNS), range(len(entries)))
    )
    run_boundaries = np.flatnonzero(
        np.diff(entries["run"].to_numpy(), prepend=-1, append=-1)
    )

    sorted_indices = []
    capture_numbers = []
    previous_key = None
    for key, *_, row_index in loser_tree_merge(
        [sort_keys[start:end] for start, end in pairwise(run_boundaries)]
    ):
        sorted_indices.append(row_index)
        capture_numbers.append(capture_numbers[-1] + 1 if key == previous_key else 1)
        previous_key = key
    merged = entries.select(_ENTRY_SCHEMA.names).take(sorted_indices)
    merged = merged.append_column(
        SLICE, [np.full(len(sorted_indices), TaskContext.get().partitionId())]
    )
    merged = merged.append_column(INDEX, [np.arange(len(sorted_indices))])
    yield from merged.append_column("capture_no", [capture_numbers]).to_batches()
