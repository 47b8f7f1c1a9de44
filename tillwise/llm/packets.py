"""Bulk shuffle of integer columns.

A corpus has about one n-gram for every six bytes, so one Spark row per n-gram would be many times
larger than the text. Instead, each task serialises all its data for one ``target`` shard into a
compressed *packet*, and Spark shuffles and groups the packets. ``kind`` identifies a packet's schema.

With very many shards, these packets would be nearly empty. A task therefore partitions its data into
at most ``FAN_OUT`` shard ranges, and each later shuffle merges the packets of a range and repartitions
them into narrower ranges. Three shuffles cover sixteen million shards, and packets stay large at any scale.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillwise.llm.arrays import run_offsets, split_batches
from tillwise.session import get_shuffle_partitions

PACKET_SCHEMA = "target long, kind int, packet binary"
FAN_OUT = 256

_COLUMN_HEADER_FORMAT = "<qB?"
_BUNDLE_BYTES = 6 << 20


def shard_count(amount: int, per_shard: int) -> int:
    """Return the number of shards needed to hold ``amount``, with a minimum of one."""
    return max(-(-amount // per_shard), 1)


def _compress_columns(
    compressor: zstandard.ZstdCompressor, columns: tuple[np.ndarray, ...]
) -> bytes:
    """Compress each byte plane of each column separately, since high bytes vary far less than low bytes."""
    stream, output = compressor.compressobj(), []
    for column in columns:
        values = column.astype("<u8")
        xor_deltas = values.copy()
        xor_deltas[1:] ^= values[:-1]
        is_delta_encoded = np.count_nonzero(
            xor_deltas.view(np.uint8)
        ) < 0.9 * np.count_nonzero(values.view(np.uint8))
        encoded = xor_deltas if is_delta_encoded else values
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        output.append(
            stream.compress(
                struct.pack(
                    _COLUMN_HEADER_FORMAT, len(encoded), width, bool(is_delta_encoded)
                )
            )
        )
        for byte in range(width):
            output.append(stream.compress(encoded.astype(np.uint8)))
            output.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            encoded >>= 8
    return b"".join([*output, stream.flush()])


def pack(*columns: np.ndarray) -> bytes:
    """Serialise integer columns, which may differ in length, into one compressed packet."""
    return _compress_columns(zstandard.ZstdCompressor(level=1), columns)


def unpack(packet: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialise a packet into columns of signed 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    columns, offset = [], 0
    while offset < len(data):
        length, width, is_delta_encoded = struct.unpack_from(
            _COLUMN_HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_COLUMN_HEADER_FORMAT)
        encoded = np.zeros(length, "<i8")
        for byte in range(width):
            encoded.view(np.uint8)[byte::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        columns.append(
            np.bitwise_xor.accumulate(encoded) if is_delta_encoded else encoded
        )
    return columns


def _spans(shards: int) -> list[int]:
    """Return the number of shards that a packet covers at each shuffle stage."""
    return (
        [1]
        if shards <= FAN_OUT
        else [*(FAN_OUT * span for span in _spans(shard_count(shards, FAN_OUT))), 1]
    )


def _build_packets(
    targets: np.ndarray, columns: Iterable[np.ndarray], span: int, kind: int
) -> pa.RecordBatch:
    if span > 1:
        targets, columns = targets // span, [targets, *columns]
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(targets[order])
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        _compress_columns(
            compressor, tuple(column[order[start:end]] for column in columns)
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "target": targets[order[offsets[:-1]]].astype(np.int64),
            "kind": np.full(len(packets), kind, np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def scatter(
    targets: np.ndarray, shards: int, *columns: np.ndarray, kind: int = 0
) -> pa.RecordBatch:
    """Partition rows by target into packets for ``deliver``, preserving row order within each target."""
    return _build_packets(targets, columns, _spans(shards)[0], kind)


def opened(
    packets: pa.Table | pa.RecordBatch, kind: int = 0
) -> Iterator[list[np.ndarray]]:
    """Yield the unpacked columns of each packet of the given kind."""
    for packet_kind, packet in zip(
        packets["kind"].to_pylist(), packets["packet"], strict=True
    ):
        if packet_kind == kind:
            yield unpack(packet.as_buffer())


def gather(
    packets: pa.Table | pa.RecordBatch, width: int = 0, kind: int = 0
) -> list[np.ndarray]:
    """Concatenate the columns of all packets of the given kind, or return ``width`` empty columns if none match."""
    column_chunks = (
        list(zip(*opened(packets, kind), strict=True))
        or [[np.empty(0, np.int64)]] * width
    )
    return [np.concatenate(column_chunks.pop(0)) for _ in range(len(column_chunks))]


def partition_by_target(packets: DataFrame) -> DataFrame:
    """Partition and sort packets by target, allowing Spark to split skewed partitions."""
    return packets.hint("rebalance", "target").sortWithinPartitions("target")


def iter_target_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(target, packets)`` from the output of ``partition_by_target``, a few megabytes at a time."""
    for batch in split_batches(batches, _BUNDLE_BYTES, "packet"):
        for start, end in pairwise(run_offsets(batch["target"].to_numpy()).tolist()):
            yield batch["target"][start].as_py(), batch[start:end]


def _relay_packets(
    batches: Iterable[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for _, batch in iter_target_batches(batches):
        for kind in batch["kind"].unique().to_pylist():
            targets, *columns = gather(batch, kind=kind)
            yield _build_packets(targets, columns, span, kind)


def deliver(packets: DataFrame, shards: int) -> DataFrame:
    """Reshuffle packets from ``scatter`` until each covers a single shard, ready to be grouped by ``target``."""
    for span in _spans(shards)[1:]:
        packets = partition_by_target(packets).mapInArrow(
            partial(_relay_packets, span=span), PACKET_SCHEMA
        )
    return packets


def replicate_rows(rows: DataFrame, num_replicas: int) -> DataFrame:
    """Replicate each row once per ``lane``. Large fan-outs run in stages so that no task creates every copy."""
    rows = rows.withColumn("lane", lit(0))
    width = num_replicas
    for span in _spans(num_replicas):
        rows = rows.withColumn(
            "lane",
            expr(
                f"explode(sequence(lane, least(lane + {width}, {num_replicas}) - 1, {span}))"
            ),
        )
        if span > 1:
            rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), "lane")
            width = span
    return rows
