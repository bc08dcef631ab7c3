"""Store a tokenised corpus as files of checksummed records, with an index for random access.

The folder contains ``part-*.tfrecord`` files, whose names sort in document order, and a Parquet table named
``index``. Each record (see ``records``) holds one document: its id (8 bytes), a non-null flag (1), the bytes per token
id (1), and the token ids, all little-endian. Token ids use two bytes if the vocabulary fits, and four otherwise.

Tasks write to hidden temporary files and rename them on completion. Retries write the same bytes to the same names,
so losing an executor only reruns its tasks. The index is written last, so a folder without one is incomplete.
Tasks open files through Arrow, which supports mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import math
import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from suntally.llm.arrays import group_offsets, to_binary_array
from suntally.llm.pretokens import PreTokenizer, read_tokenizer
from suntally.llm.records import CorruptRecordError, RecordFramer
from suntally.llm.text import (
    release_memory,
    size_ranges,
    small_arrow_batches,
    sanitise_text,
)
from suntally.session import create_local_dataframe, materialize
from suntally.sources import folders

INDEX_SCHEMA = "record long, doc_id long, start long, n_tokens long, file string, offset long, size long"
# Index entries emitted by one task, with ``record`` and ``start`` relative to its partition (``part``).
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["part", "record", "doc_id", "start", "n_tokens", "offset", "size"], pa.int64()
    )
    | {"file": pa.utf8()}
)
_HEADER_FORMAT = "<q?B"
_ENTRIES_PER_BATCH = 4096
_READ_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
# Multiplier for the tokenizer's default memory budget, since writing needs little other memory.
_TOKENIZER_ROOM = 4


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Write each text's token ids followed by ``end_id`` to an empty ``folder``, in ascending ``doc_id`` order.

    Files roll over once they reach ``file_bytes``, and records are never split. Null or empty text yields only
    ``end_id``. Duplicate rows are preserved, null ids sort first, ties on id are broken by a hash of the text, and
    other columns are ignored. Long texts are encoded in chunks, which does not affect the result.
    """
    spark = documents.sparkSession
    if any(folders.list_dir(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    tokenizer = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )
    write_partition = partial(
        _write, folders.qualify_path(spark, folder), tokenizer, end_id, file_bytes
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with small_arrow_batches(spark):
        entries_df = materialize(
            sorted_df.mapInArrow(write_partition, from_arrow_schema(_ENTRY_SCHEMA))
        )
    _build_global_index(entries_df).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one ``INDEX_SCHEMA`` row per record. ``start`` is the record's global token offset."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records with ``fetch_records``, in write order or in a random order determined by ``shuffle_seed``.

    Only the index is sorted. Token ids are read directly by the task that returns them, so they are never shuffled.
    """
    index_df = read_index(spark, folder)
    sort_keys = (
        [col("record")]
        if shuffle_seed is None
        else [xxhash64(lit(shuffle_seed), "record"), "record"]
    )
    min_partitions = math.ceil(
        (index_df.select(F.sum("size")).first()[0] or 0) / _TASK_BYTES
    )
    n_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return fetch_records(
        index_df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        folder,
    )


def fetch_records(entries_df: DataFrame, folder: str) -> DataFrame:
    """Return ``record``, ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the given index entries, preserving order.

    Token ids are little-endian unsigned 32-bit integers. A corrupt record fails the job, reporting its file and offset.
    """
    fetch_partition = partial(
        _fetch_batches, folders.qualify_path(entries_df.sparkSession, folder)
    )
    locations_df = entries_df.select("record", "start", "file", "offset", "size")
    return locations_df.mapInArrow(
        fetch_partition,
        "record long, doc_id long, start long, n_tokens long, ids binary",
    )


def _build_global_index(entries_df: DataFrame) -> DataFrame:
    """Convert partition-relative entries to a global index, collecting one row per partition to compute offsets."""
    totals = sorted(
        entries_df.groupBy("part").agg(count("*"), F.sum("n_tokens")).collect()
    )
    offsets = (
        accumulate((row[column] for row in totals), initial=0) for column in (1, 2)
    )
    offset_rows = list(zip((row[0] for row in totals), *offsets, strict=False))
    offsets_df = create_local_dataframe(
        entries_df.sparkSession, offset_rows, "part long, records long, ids long"
    )
    return entries_df.join(broadcast(offsets_df), "part").selectExpr(
        "record + records AS record",
        "doc_id",
        "start + ids AS start",
        "n_tokens",
        "file",
        "offset",
        "size",
    )


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", address))


def _get_pre_tokenizer(tokenizer: Broadcast) -> PreTokenizer:
    """Return the worker's pre-tokenizer, stored in its copy of the broadcast so later tasks reuse the word cache."""
    worker_state = tokenizer.value
    if "splitter" not in worker_state:
        worker_state["splitter"] = PreTokenizer(
            worker_state["definition"], _TOKENIZER_ROOM
        )
    return worker_state["splitter"]


def _write(
    address: str,
    tokenizer: Broadcast,
    end_id: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task, (fs, folder) = TaskContext.get(), _resolve_filesystem(address)
    indexed = _assign_file_offsets(
        _encode_records(_get_pre_tokenizer(tokenizer), end_id, batches),
        task.partitionId(),
        file_bytes,
    )
    for file_name, records in groupby(indexed, lambda item: item[0]["file"]):
        temp_path = f"{folder}/.{file_name}.{task.taskAttemptId()}"
        fs.create_dir(folder)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as file:
            while entries := [
                _write_record(file, *item)
                for item in islice(records, _ENTRIES_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
        fs.move(temp_path, f"{folder}/{file_name}")


def _write_record(file: pa.NativeFile, entry: dict, record: bytes) -> dict:
    file.write(record)
    return entry


def _encode_records(
    pre_tokenizer: PreTokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the document id, token count and framed record for each row."""
    framer = RecordFramer()
    id_width = 2 if max(pre_tokenizer.largest_id, end_id) < 1 << 16 else 4
    for batch in batches:
        for rows, token_ids, sizes in pre_tokenizer.encode_texts(
            batch["text"], end_id, f"<u{id_width}"
        ):
            doc_ids = batch["doc_id"][rows].to_pylist()
            payloads = [
                b"".join(
                    [
                        struct.pack(
                            _HEADER_FORMAT, doc_id or 0, doc_id is not None, id_width
                        ),
                        token_ids[start:end],
                    ]
                )
                for doc_id, (start, end) in zip(
                    doc_ids, pairwise(group_offsets(sizes)), strict=True
                )
            ]
            yield from zip(doc_ids, sizes.tolist(), framer.frame(payloads), strict=True)
        release_memory()


def _assign_file_offsets(
    records: Iterable[tuple], part: int, file_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Assign each record a file and byte offset, and yield it with its ``_ENTRY_SCHEMA`` entry."""
    file_idx = offset = start = 0
    for idx, (doc_id, n_tokens, record) in enumerate(records):
        location = {
            "file": f"part-{part:07d}-{file_idx:05d}.tfrecord",
            "offset": offset,
            "size": len(record),
        }
        yield {
            "part": part,
            "record": idx,
            "doc_id": doc_id,
            "start": start,
            "n_tokens": n_tokens,
            **location,
        }, record
        start = start + n_tokens
        offset = offset + len(record)
        if offset >= file_bytes:
            file_idx, offset = file_idx + 1, 0


def _fetch_batches(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    framer, (fs, folder) = RecordFramer(), _resolve_filesystem(address)
    for entries in (
        batch[rows]
        for batch in batches
        for rows in size_ranges(batch["size"].to_numpy(), _READ_BYTES)
    ):
        try:
            payloads = framer.unframe(list(_read_entries(fs, folder, entries)))
        except CorruptRecordError as error:
            error.add_note(
                f"at byte {entries['offset'][error.number]} of {address}/{entries['file'][error.number]}"
            )
            raise
        doc_ids, token_ids = zip(*map(_decode_payload, payloads), strict=True)
        columns = {
            "record": entries["record"],
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entries["start"],
        }
        sizes = np.array([len(ids) for ids in token_ids])
        flat_ids = np.concatenate(token_ids, dtype="<u4")
        yield pa.record_batch(
            {**columns, "n_tokens": sizes, "ids": to_binary_array(flat_ids, sizes)}
        )


def _read_entries(
    fs: FileSystem, folder: str, entries: pa.RecordBatch
) -> Iterator[memoryview]:
    """Yield the record bytes for each entry, coalescing contiguous records in a file into a single read."""
    files, offsets, sizes = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("file", "offset", "size")
    )
    needs_new_read = (files[1:] != files[:-1]) | (
        offsets[1:] != offsets[:-1] + sizes[:-1]
    )
    for first, end in pairwise([0, *np.flatnonzero(needs_new_read) + 1, len(entries)]):
        bounds = group_offsets(sizes[first:end])
        with fs.open_input_file(f"{folder}/{files[first]}") as file:
            buffer = memoryview(file.read_at(bounds[-1], offsets[first]))
        yield from (buffer[start:stop] for start, stop in pairwise(bounds))


def _decode_payload(payload: memoryview) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, id_width = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{id_width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids
