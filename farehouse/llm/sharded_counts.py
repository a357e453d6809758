"""Join each text's n-grams to a count table that is too large for a single task.

One row per n-gram would shuffle many times the corpus size. Instead, each block of texts sends its distinct keys to
the shards that own their key ranges. Each shard responds with the counts of the keys it has, and the responses are
joined back to the block. Keys are sorted, delta-encoded as varints and packed into one row (a *packet*) per block and
shard. This limits skew: a shard receives even a hot key only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.ragged import prefix_sums, run_starts
from farehouse.llm.words import blocks

PACKET_SCHEMA = (
    "address long, kind long, sender long, width long, first long, payload binary"
)

# Packet kinds in delivery order: count table, lookup request, lookup response, text block.
TABLE, QUESTION, ANSWER, TEXTS = range(4)

# A prime larger than any task's block count, so that block ids are unique and evenly distributed across tasks.
_BLOCKS_PER_TASK = 1_000_003


@dataclass(frozen=True)
class Counts:
    """Non-negative `keys` in ascending order, each with a row of non-negative `values`."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, parts: Iterable[Counts], width: int) -> Counts:
        """Concatenate `parts` and sort by key. Rows narrower than `width` are zero-padded."""
        parts = [cls(np.zeros(0, np.int64), np.zeros((0, width), np.int64)), *parts]
        keys = np.concatenate([part.keys for part in parts])
        values = np.zeros((len(keys), width), np.int64)
        for part, start in zip(parts, prefix_sums([len(part.keys) for part in parts])):
            values[start : start + len(part.keys), : part.values.shape[1]] = part.values
        return cls(keys, values).take(np.argsort(keys, kind="stable"))

    def take(self, indices: np.ndarray) -> Counts:
        return Counts(self.keys[indices], self.values.take(indices, axis=0))

    def summed(self) -> Counts:
        starts = run_starts(self.keys)
        cumulative = np.cumsum(self.values, axis=0).take(
            np.append(starts, len(self.keys))[1:] - 1, axis=0
        )
        return Counts(self.keys[starts], np.diff(cumulative, axis=0, prepend=0))


class KeyIndex:
    """Lookup index over `Counts`. Keys are hashes, so their leading bits locate them to within a few rows."""

    def __init__(self, counts: Counts):
        self._shift = max(
            0,
            int(counts.keys.max(initial=0)).bit_length()
            - len(counts.keys).bit_length()
            - 1,
        )
        self._firsts = prefix_sums(np.bincount(counts.keys >> self._shift))
        self._keys = np.append(counts.keys, np.iinfo(np.int64).max)
        self._values = np.pad(counts.values, [(0, 1), (0, 0)])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for `keys`, which need not be sorted. Missing keys get zeros."""
        indices = self._firsts.take(keys >> self._shift, mode="clip")
        probed_keys = self._keys[indices]
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = self._keys[indices[pending]]
            pending = pending[probed_keys[pending] < keys[pending]]
        return self._values.take(np.where(probed_keys == keys, indices, -1), axis=0)


@dataclass(frozen=True)
class KeySpace:
    """Range-partitions keys, the leading `bits` of 64-bit hashes, into `shards` equal ranges."""

    bits: int
    shards: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys // (2**self.bits // self.shards + 1)


def pack(
    counts: Counts, addresses: np.ndarray, kind: int, sender: int = 0
) -> pa.RecordBatch:
    """Serialise `counts` into one packet per run of equal addresses. Keys only need to be sorted within each run."""
    starts = run_starts(addresses)
    width = counts.values.shape[1]
    deltas = np.diff(counts.keys, prepend=0)
    deltas[starts] = 0
    varint_bytes, mask = zip(
        *(_encode_varints(column) for column in (deltas, *counts.values.T))
    )
    mask = np.concatenate(mask)
    data = np.concatenate(varint_bytes).T[mask.T]
    offsets = prefix_sums(mask.sum(axis=0, dtype=np.uint16))[
        np.append(starts, len(deltas))
    ].astype(np.int32)
    constants = {"kind": kind, "sender": sender, "width": width}
    return pa.record_batch(
        {
            "address": addresses[starts],
            **{
                name: np.full(len(starts), value, np.int64)
                for name, value in constants.items()
            },
            "first": counts.keys[starts],
            "payload": pa.Array.from_buffers(
                pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, data))]
            ),
        }
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return varint bytes and a mask of those in use, one row per byte position. Bit 7 is the continuation bit."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    varint_bytes = np.empty((max_bytes, len(values)), np.uint8)
    mask = np.ones((max_bytes + 1, len(values)), bool)
    remaining = values.copy()
    for pos in range(max_bytes):
        mask[pos + 1] = remaining > 127
        varint_bytes[pos] = (
            remaining.astype(np.uint8) | mask[pos + 1].view(np.uint8) << 7
        )
        remaining >>= 7
    return varint_bytes, mask[:-1]


def unpack(packets: pa.RecordBatch) -> tuple[Counts, np.ndarray]:
    """Deserialise packets of equal width. Return their rows in packet order and the sender of each row."""
    payloads = packets["payload"].to_pylist()
    data = np.frombuffer(b"".join(payloads), np.uint8)
    varint_ends = np.flatnonzero(data < 128)
    values = data[varint_ends].astype(np.int64)
    pending = np.flatnonzero(data[varint_ends - 1] > 127)
    lookback = 1
    while len(pending):
        positions = varint_ends[pending] - lookback
        values[pending] = values[pending] << 7 | data[positions] & 127
        pending = pending[data[positions - 1] > 127]
        lookback = lookback + 1
    rows = values.reshape(-1, packets["width"][0].as_py() + 1)
    bounds = (
        np.searchsorted(varint_ends, prefix_sums(list(map(len, payloads))))
        // rows.shape[1]
    )
    keys = np.cumsum(rows[:, 0])
    keys += np.repeat(packets["first"].to_numpy() - keys[bounds[:-1]], np.diff(bounds))
    return Counts(keys, rows[:, 1:]), np.repeat(
        packets["sender"].to_numpy(), np.diff(bounds)
    )


def get_packet_kind(packets: pa.RecordBatch) -> int:
    return packets["kind"][0].as_py()


PacketHandler = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def dispatch_packets(
    packets: DataFrame,
    n_tasks: int,
    handler: PacketHandler,
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Call `handler` per address with its packets sorted by kind, in batches of one kind and width of about 1 MB."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets_mb = (
            prefix_sums(pc.binary_length(batch["payload"]).to_numpy())[:-1] >> 20
        )
        group_keys = [
            offsets_mb,
            *(batch[name].to_numpy() for name in ("address", "kind", "width")),
        ]
        starts = sorted(
            set(
                chain.from_iterable(
                    run_starts(group_key).tolist() for group_key in group_keys
                )
            )
        )
        return (
            batch.slice(start, end - start)
            for start, end in zip(starts, [*starts[1:], len(batch)])
        )

    def dispatch_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            chain.from_iterable(map(split_runs, batches)),
            lambda run: run["address"][0].as_py(),
        ):
            yield from handler(runs)

    partitioned = packets.repartitionById(
        n_tasks, F.pmod("address", F.lit(n_tasks)).cast("int")
    )
    return partitioned.sortWithinPartitions("address", "kind", "width").mapInArrow(
        dispatch_partition, schema
    )


def _lookup_counts(table: Counts, requests: pa.RecordBatch) -> pa.RecordBatch:
    requested, senders = unpack(requests)
    indices = np.searchsorted(table.keys, requested.keys)
    matched = np.append(table.keys, -1)[indices] == requested.keys
    return pack(table.take(indices[matched]), senders[matched], ANSWER)


def _route_to_sender(texts: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: texts["sender" if name == "address" else name]
            for name in texts.schema.names
        }
    )


def _make_lookup_handler(width: int) -> PacketHandler:
    def handle_lookups(received: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Counts.stacked([], width)
        for kind, runs in groupby(received, get_packet_kind):
            if kind == TABLE:
                table = Counts.stacked((unpack(run)[0] for run in runs), width)
            else:
                yield from (
                    (
                        _lookup_counts(table, run)
                        if kind == QUESTION
                        else _route_to_sender(run)
                    )
                    for run in runs
                )

    return handle_lookups


def _handle_sum_requests(
    received: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for kind, runs in groupby(received, get_packet_kind):
        if kind == QUESTION:
            requests = list(runs)
            totals = Counts.stacked((unpack(run)[0] for run in requests), 1).summed()
            duplicates = totals.take(np.flatnonzero(totals.values[:, 0] > 1))
            yield from (_lookup_counts(duplicates, run) for run in requests)
        else:
            yield from map(_route_to_sender, runs)


def join_counts(
    texts: DataFrame,
    key_space: KeySpace,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    build_output: Callable[[pa.RecordBatch, Counts], dict],
    schema: str,
    table: DataFrame | None = None,
    width: int = 1,
    replicas: int = 1,
) -> DataFrame:
    """Look up counts for each text block's keys (from `extract_keys`) and return the rows from `build_output`.

    Counts come from the `TABLE` packets in `table`, with up to `width` values per key. When the texts are larger than
    the table, use `replicas` to spread each shard's requests over several copies. Without a table, the counts are
    occurrences across all texts, returned only for keys that occur more than once.
    """
    count_from_texts = table is None
    n_tasks = key_space.shards * (1 if count_from_texts else replicas)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, block in enumerate(
            blocks(batches), TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        ):
            keys = np.sort(extract_keys(block))
            starts = run_starts(keys)
            occurrences = np.diff(starts, append=len(keys))[:, None]
            request = Counts(
                keys[starts], occurrences if count_from_texts else occurrences[:, :0]
            )
            yield pack(
                request,
                (sender * key_space.shards) % n_tasks
                + key_space.shard_of(request.keys),
                QUESTION,
                sender,
            )
            yield _pack_text_block(block, sender % n_tasks, sender)

    def handle_responses(
        received: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        *responses, text_packet = received
        block = pa.ipc.open_stream(
            text_packet["payload"][0].as_buffer()
        ).read_next_batch()
        yield pa.record_batch(
            build_output(
                block, Counts.stacked((unpack(run)[0] for run in responses), width)
            )
        )

    # Sort so that a retried task produces the same blocks and responses to its first attempt remain valid.
    requests = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        build_requests, PACKET_SCHEMA
    )
    if count_from_texts:
        response_packets = dispatch_packets(requests, n_tasks, _handle_sum_requests)
    else:
        replicated = table.withColumn(
            "address",
            F.explode(
                F.sequence("address", F.lit(n_tasks - 1), F.lit(key_space.shards))
            ),
        )
        response_packets = dispatch_packets(
            requests.unionByName(replicated), n_tasks, _make_lookup_handler(width)
        )
    return dispatch_packets(response_packets, n_tasks, handle_responses, schema)


def _pack_text_block(
    block: pa.RecordBatch, address: int, sender: int
) -> pa.RecordBatch:
    """Serialise a block of texts into a single compressed packet."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
        stream.write_batch(block)
    header = {
        "address": address,
        "kind": TEXTS,
        "sender": sender,
        "width": 0,
        "first": 0,
    }
    return pa.RecordBatch.from_pylist(
        [{**header, "payload": sink.getvalue().to_pybytes()}]
    )
