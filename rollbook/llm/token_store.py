"""Binary token id storage with per-document compression and random access.

Short documents compress poorly on their own, so all documents share one zstandard dictionary
trained on a sample of their token id arrays. A store is a folder containing:

- `dictionary.zstd`: the shared dictionary;
- `shards/*.bin`: a header with the token id width and the dictionary's SHA-256, then one zstandard
  frame of little-endian ids per document, in ascending `doc_id` order within and across shards;
- `index`: a Parquet table of `doc_id`, `start` (the document's global token offset), `n_tokens`,
  and the `shard`, `byte_offset` and `n_bytes` of its frame.

Each task attempt writes a uniquely named shard, and only shards referenced by the index belong to
the store. The index is committed last, so failed or retried tasks cannot corrupt reads.
"""

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import to_binary_array, lengths_to_offsets, slice_text_batches
from rollbook.llm.encoding import Encoder, Vocabulary
from rollbook.llm.sampling import bounded_sample
from rollbook.llm.texts import select_id_and_text
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.sources.folders import (
    to_arrow_uri,
    resolve_existing_path,
    escape_glob,
    make_folder,
    glob_paths,
    materialize,
)

_MAGIC = b"RBTOKEN1"
_HEADER_FORMAT = "<8sB32s"
_DICTIONARY_FILENAME = "dictionary.zstd"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard string, byte_offset long, n_bytes long"
# A dictionary mainly benefits short documents, so it is trained on texts of at most this size.
_SHORT_TEXT_BYTES = 4096
_IDS_PER_READ = 2**20


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int | None = None,
    sample_size: int = 2000,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
) -> None:
    """Tokenize each full `text`, append `end_id` if given, and write a store to an empty folder.

    The dictionary is trained on at most `sample_size` short texts, sampled by hash. Null text is
    treated as empty and null document ids sort first. Rows with duplicate ids are all stored,
    ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    id_type = np.dtype(vocabulary.id_type if (end_id or 0) < 2**16 else "<u4")
    texts = select_id_and_text(documents)
    samples = _sample_token_arrays(texts, vocabulary, end_id, id_type, sample_size)
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_type.itemsize, hashlib.sha256(dictionary).digest()
    )

    make_folder(spark, f"{folder}/shards")
    uri = to_arrow_uri(make_folder(spark, folder))
    fs, root = FileSystem.from_uri(uri)
    with fs.open_output_stream(
        f"{root}/{_DICTIONARY_FILENAME}", compression=None
    ) as output:
        output.write(dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = Encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(
            level,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        shard = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
        task_fs, task_root = FileSystem.from_uri(uri)
        with task_fs.open_output_stream(f"{task_root}/shards/{shard}") as shard_file:
            shard_file.write(header)
            ids_written, bytes_written = 0, len(header)
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.encode(batch["text"], end_id)
                arrays = to_binary_array(ids.astype(id_type), offsets).to_pylist()
                frames = [compressor.compress(array) for array in arrays]
                shard_file.write(b"".join(frames))
                frame_offsets = lengths_to_offsets(
                    np.fromiter(map(len, frames), np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": ids_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "shard": pa.repeat(shard, len(batch)),
                        "byte_offset": bytes_written + frame_offsets[:-1],
                        "n_bytes": np.diff(frame_offsets),
                    }
                )
                ids_written += offsets[-1]
                bytes_written += frame_offsets[-1]

    # The last two keys break ties on `doc_id` and let range partitioning split a skewed id.
    sort_keys = ["doc_id", "hash", "origin"]
    keyed = texts.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = materialize(sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA))
    _with_global_start(entries).write.parquet(f"{folder}/index")


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32) from a store.

    `where` filters on the index columns, and only the matching frames are read. Reading fails on a
    corrupt frame or on a shard written with a different dictionary.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{escape_glob(folder)}/index")
    uri = to_arrow_uri(resolve_existing_path(spark, folder))

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ShardReader(uri)
        for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
            shard = entries["shard"][0].as_py()
            byte_offset = entries["byte_offset"][0].as_py()
            arrays = reader.read(shard, byte_offset, entries["n_bytes"].to_pylist())
            lengths = np.fromiter(map(len, arrays), np.int64)
            ids = to_binary_array(
                np.concatenate(arrays).astype("<u4"), lengths_to_offsets(lengths)
            )
            columns = [entries["doc_id"], entries["start"], lengths, ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    selected = index if where is None else index.filter(where)
    return selected.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Reads documents by index entry from the store at a URI. Does not require Spark."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri)
        with self._files.open_input_file(
            f"{self._root}/{_DICTIONARY_FILENAME}"
        ) as source:
            dictionary = source.read()
        self._digest = hashlib.sha256(dictionary).digest()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(
        self, shard: str, byte_offset: int, frame_sizes: list[int]
    ) -> list[np.ndarray]:
        """Fetch contiguous frames in a single range read and return each document's token ids."""
        with self._files.open_input_file(f"{self._root}/shards/{shard}") as source:
            header = source.read_at(struct.calcsize(_HEADER_FORMAT), 0)
            magic, width, digest = struct.unpack(_HEADER_FORMAT, header)
            if (magic, digest) != (_MAGIC, self._digest):
                raise ValueError(
                    f"{shard} was not written with this store's dictionary"
                )
            data = source.read_at(sum(frame_sizes), byte_offset)
        frames = (
            data[start:end]
            for start, end in pairwise(lengths_to_offsets(frame_sizes).tolist())
        )
        return [
            np.frombuffer(self._decompressor.decompress(f), f"<u{width}")
            for f in frames
        ]


def _sample_token_arrays(
    texts: DataFrame,
    vocabulary: Vocabulary,
    end_id: int | None,
    id_type: np.dtype,
    count: int,
) -> list[bytes]:
    short_texts = texts.filter(F.octet_length("text").between(1, _SHORT_TEXT_BYTES))
    sample = bounded_sample(short_texts, count, texts.count()).collect()
    distinct_texts = pa.array(dict.fromkeys(row.text for row in sample), pa.string())
    ids, offsets = Encoder(vocabulary).encode(distinct_texts, end_id)
    return to_binary_array(ids.astype(id_type), offsets).to_pylist()


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the samples as a raw-content dictionary.
        return b"".join(samples)[-size:]


def _with_global_start(entries: DataFrame) -> DataFrame:
    """Convert `start` from a shard-relative token offset to a global one."""
    shards = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    offsets = with_exclusive_prefix_sum(
        shards, [], ["shard"], F.col("tokens"), "base"
    ).drop("tokens")
    joined = lookup_join(entries, offsets, ["shard"])
    return joined.withColumn("start", F.col("base") + F.col("start")).select(
        *entries.columns
    )


def _group_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded runs of index entries whose frames are contiguous within one shard."""
    shard_ids = entries["shard"].dictionary_encode().indices.to_numpy()
    offsets = entries["byte_offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    has_gap = (np.diff(shard_ids) != 0) | (np.diff(offsets) != sizes[:-1])
    crosses_read_boundary = np.diff(entries["start"].to_numpy() // _IDS_PER_READ) != 0
    split_points = np.flatnonzero(has_gap | crosses_read_boundary) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(entries)]):
        if start < end:
            yield entries.slice(start, end - start)
