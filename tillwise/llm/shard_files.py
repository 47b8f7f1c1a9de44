"""Store read-only model shards as Arrow files in a shared folder, and route lookups to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Protocol
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tillwise.llm.arrays import list_array
from tillwise.llm.packets import (
    PACKET_SCHEMA,
    iter_target_batches,
    partition_by_target,
    scatter,
    deliver,
    gather,
)


class ShardReader(Protocol):
    """Interface for batch lookups that map request columns to response columns, row for row."""

    def look_up(self, columns: Sequence[np.ndarray], /) -> Sequence[np.ndarray]: ...


def save_shard(folder: str, shard: int, arrays: Sequence[np.ndarray]) -> None:
    """Write a shard to a unique temporary file and rename it, so that retried or failed tasks cannot corrupt it."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    batch = pa.record_batch(
        {
            str(index): list_array(array, [0, len(array)])
            for index, array in enumerate(arrays)
        }
    )
    temp_path = f"{path}/.{shard}-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, f"{path}/{shard}.arrow")


def open_shard(folder: str, shard: int) -> list[np.ndarray]:
    """Load a shard's arrays, memory-mapping them on a local filesystem and reading them in full otherwise."""
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{shard}.arrow")
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def for_each_shard(
    packets: DataFrame,
    shards: int,
    build_shard: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``build_shard`` with each shard's id and packets, including shards that received no packets."""
    shard_ids = packets.sparkSession.range(shards).selectExpr("id AS target")
    groups = (
        deliver(packets, shards)
        .unionByName(shard_ids, allowMissingColumns=True)
        .groupBy("target")
    )
    return groups.applyInArrow(
        lambda key, group: pa.table(build_shard(key[0].as_py(), group)), schema
    )


def _lookup_batches(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    reader: Callable[[list[np.ndarray]], ShardReader],
    senders: int,
) -> Iterator[pa.RecordBatch]:
    for shard, packets in iter_target_batches(batches):
        sender_ids, *request_columns = gather(packets)
        response_columns = reader(open_shard(folder, shard)).look_up(request_columns)
        yield scatter(
            sender_ids,
            senders,
            np.broadcast_to(shard, len(sender_ids)),
            *response_columns,
        )


def query_shards(
    requests: DataFrame,
    folder: str,
    reader: Callable[[list[np.ndarray]], ShardReader],
    shards: int,
    senders: int,
) -> DataFrame:
    """Look up scattered requests in their shards and route the responses back to the senders.

    A request's first column is its sender id, and a response's first column is its shard id.
    A task opens only the shards that its packets target. Any task can open any shard, so Spark can
    split the requests for a hot shard across tasks.
    """
    lookup_fn = partial(_lookup_batches, folder=folder, reader=reader, senders=senders)
    return deliver(
        partition_by_target(deliver(requests, shards)).mapInArrow(
            lookup_fn, PACKET_SCHEMA
        ),
        senders,
    )
