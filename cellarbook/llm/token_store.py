"""Store token ids in raw binary shards, with an index for constant-time document lookup.

::

    <root>/ids/000007.bin     raw little-endian token ids, in ascending ``doc_id`` order
    <root>/index/000003.mph   key count, perfect hash pilots, one ``SLOT_DTYPE`` record per key
    <root>/manifest.json      token id width and shard start offsets; written last

A key's fingerprint is its ``xxhash64``. It determines the index partition and, through the minimal
perfect hash, the slot. The slot also stores the fingerprint, which is unique among 64-bit keys, so
a missing key is always detected. Tasks write through ``pyarrow.fs``, so the root must be a path or
URI that it supports and that all executors share.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from cellarbook.llm.arrays import RaggedArray, slice_by_size, mark_run_starts
from cellarbook.llm.batches import (
    Batches,
    id_column,
    select_texts_with_id,
    map_batches,
    map_groups,
    split_text_batches,
)
from cellarbook.llm.encoding import ENCODE_BATCH_BYTES, Encoder
from cellarbook.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    buckets_of,
    find_pilots,
    compute_slots,
)
from cellarbook.sources.scratch import materialize

# Offset and length are measured in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i4")]
)
_SIZE_DTYPE = np.dtype("<i8")
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"

# Must match the seed of Spark's ``xxhash64``.
_SEED = 42

_IDS_PER_BATCH = 1 << 20


def write_token_store(docs_df: DataFrame, root: str, encoder: Encoder) -> TokenStore:
    """Encode all documents into a new store at ``root``, with one shard per ``doc_id`` range.

    The texts are shuffled once, and the session's shuffle settings determine the shard size. Null or
    empty text encodes to just the end token. Rows with a null id cannot be looked up and are dropped.
    For duplicate ids, the text that sorts first is kept. Empty input produces an empty store.
    """
    fs, path = FileSystem.from_uri(root)
    if fs.get_file_info(path).type != FileType.NotFound:
        raise FileExistsError(f"{root} exists already")
    sorted_df = select_texts_with_id(docs_df).repartitionByRange("doc_id")
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text")
    id_bytes = 2 if encoder.id_limit <= 1 << 16 else 4
    write_shard = partial(_write_shard, root, encoder, id_bytes)
    locations_df = materialize(map_batches(sorted_df, write_shard, _LOCATION_SCHEMA))

    shard_sizes = dict(locations_df.groupBy("shard").agg(F.sum("length")).collect())
    preceding_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))
    )
    store = TokenStore(root, id_bytes, tuple(accumulate(preceding_sizes, initial=0)))
    map_groups(
        store._addressed(locations_df), ["part"], store._write_part, "keys bigint"
    ).collect()
    with _open_atomic_write(f"{root}/manifest.json") as file:
        file.write(
            json.dumps(
                {"id_bytes": id_bytes, "shard_starts": store.shard_starts}
            ).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. It has as many index partitions as shards, which bounds their size."""

    root: str
    id_bytes: int
    shard_starts: tuple[int, ...]

    @classmethod
    def open(cls, root: str) -> TokenStore:
        with _opened(f"{root}/manifest.json") as file:
            manifest = json.loads(file.read())
        return cls(root, manifest["id_bytes"], tuple(manifest["shard_starts"]))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing, using four small reads and no Spark."""
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SEED
        )
        key = np.array([digest], np.uint64)
        fingerprint = int(key.view(np.int64)[0])
        with _opened(
            _part_path(self.root, fingerprint % len(self.shard_starts))
        ) as file:
            n_keys = int(_read_array(file, _SIZE_DTYPE, 0)[0])
            if n_keys == 0:
                return None
            pilot = _read_array(
                file,
                PILOT_DTYPE,
                _SIZE_DTYPE.itemsize
                + buckets_of(key, n_keys)[0] * PILOT_DTYPE.itemsize,
            )
            (slot_index,) = compute_slots(key, pilot, n_keys)
            slot = _read_array(
                file,
                SLOT_DTYPE,
                _slots_offset(n_keys) + slot_index * SLOT_DTYPE.itemsize,
            )
        stored_fingerprint, shard, offset, length = slot[0].tolist()
        if stored_fingerprint != fingerprint:
            return None
        with _opened(_shard_path(self.root, shard)) as file:
            return self._ids(file, offset, length)

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for each distinct stored ``doc_id`` in ``keys_df``.

        ``start`` is the total token count of all documents with a lower ``doc_id``, and ``ids`` holds
        little-endian unsigned 32-bit integers. Only keys and locations are shuffled.
        """
        requested_df = self._addressed(keys_df.select(id_column()).dropna().distinct())
        locations_df = map_groups(
            requested_df, ["part"], self._look_up, _LOCATION_SCHEMA
        )
        by_shard_df = locations_df.repartition(len(self.shard_starts), "shard")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            by_shard_df.sortWithinPartitions("shard", "offset"), self._fetch, schema
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        """Add ``fingerprint`` and ``part`` columns, plus a null-key placeholder row per partition."""
        n_parts = len(self.shard_starts)
        fingerprint = xxhash64("doc_id")
        keyed_df = df.withColumns(
            {"fingerprint": fingerprint, "part": pmod(fingerprint, n_parts)}
        )
        placeholders_df = df.sparkSession.range(n_parts).toDF("part")
        return keyed_df.unionByName(placeholders_df, allowMissingColumns=True)

    def _write_part(self, group: pa.Table) -> pa.Table:
        locations = group.drop_null()
        keys = locations["fingerprint"].to_numpy().view(np.uint64)
        n_keys = len(locations)
        pilots = find_pilots(keys)
        slots = np.zeros(n_keys, SLOT_DTYPE)
        slot_indices = compute_slots(keys, pilots[buckets_of(keys, n_keys)], n_keys)
        for name in SLOT_DTYPE.names:
            slots[name][slot_indices] = locations[name].to_numpy()
        with _open_atomic_write(
            _part_path(self.root, group["part"][0].as_py())
        ) as file:
            file.write(
                np.array(n_keys, _SIZE_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return pa.table({"keys": [n_keys]})

    def _look_up(self, group: pa.Table) -> pa.Table:
        with _opened(_part_path(self.root, group["part"][0].as_py())) as file:
            n_keys = int(_read_array(file, _SIZE_DTYPE, 0)[0])
            pilots = _read_array(
                file, PILOT_DTYPE, _SIZE_DTYPE.itemsize, bucket_count(n_keys)
            )
            slots = _read_array(file, SLOT_DTYPE, _slots_offset(n_keys), n_keys)
        requested = group.drop_null() if n_keys else group[:0]
        keys = requested["fingerprint"].to_numpy().view(np.uint64)
        candidates = slots[
            compute_slots(keys, pilots[buckets_of(keys, n_keys)], n_keys)
        ]
        locations = {
            name: candidates[name].copy() for name in ("shard", "offset", "length")
        }
        is_stored = candidates["fingerprint"] == keys.view(np.int64)
        return pa.table({"doc_id": requested["doc_id"], **locations}).filter(is_stored)

    def _fetch(self, batches: Batches) -> Batches:
        for batch in batches:
            run_starts = np.flatnonzero(mark_run_starts(batch["shard"].to_numpy()))
            for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
                yield from self._fetch_from_shard(
                    batch["shard"][start].as_py(), batch[start:stop]
                )

    def _fetch_from_shard(self, shard: int, locations: pa.RecordBatch) -> Batches:
        offsets = locations["offset"].to_numpy()
        lengths = locations["length"].to_numpy().astype(np.int64)
        with _opened(_shard_path(self.root, shard)) as file:
            for rows in slice_by_size(lengths, _IDS_PER_BATCH):
                token_ids = [
                    self._ids(file, *location)
                    for location in zip(offsets[rows], lengths[rows])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": locations["doc_id"][rows],
                        "start": self.shard_starts[shard] + offsets[rows],
                        "n_tokens": lengths[rows],
                        "ids": RaggedArray.of_lengths(
                            np.concatenate(token_ids), lengths[rows]
                        ).to_binary(),
                    }
                )

    def _ids(self, file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        return _read_array(
            file, np.dtype(f"<u{self.id_bytes}"), offset * self.id_bytes, length
        )


def _write_shard(
    root: str, encoder: Encoder, id_bytes: int, batches: Batches
) -> Batches:
    """Stream one sorted partition to its shard file and yield each document's location."""
    text_batches = split_text_batches(batches, ENCODE_BATCH_BYTES)
    if (first_batch := next(text_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    last_doc_id = None
    with _open_atomic_write(_shard_path(root, shard)) as file:
        for batch in chain([first_batch], text_batches):
            doc_ids = batch["doc_id"].to_numpy()
            is_new = mark_run_starts(doc_ids)
            is_new[0], last_doc_id = doc_ids[0] != last_doc_id, doc_ids[-1]
            token_ids = encoder.encode(batch["text"].filter(is_new))
            file.write(token_ids.values.astype(f"<u{id_bytes}").tobytes())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[is_new],
                    "shard": np.full(len(token_ids), shard, np.int32),
                    "offset": tokens_written + token_ids.offsets[:-1],
                    "length": token_ids.lengths.astype(np.int32),
                }
            )
            tokens_written += len(token_ids.values)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/ids/{shard:06d}.bin"


def _part_path(root: str, part: int) -> str:
    return f"{root}/index/{part:06d}.mph"


def _slots_offset(n_keys: int) -> int:
    return _SIZE_DTYPE.itemsize + bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, byte_offset), dtype, count
    )


def _opened(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. An existing file is kept, as task retries write identical bytes."""
    fs, path = FileSystem.from_uri(uri)
    directory, filename = path.rsplit("/", 1)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(temp_path) as file:
        yield file
    if fs.get_file_info(path).type == FileType.NotFound:
        fs.move(temp_path, path)
    else:
        fs.delete_file(temp_path)
