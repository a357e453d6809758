"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a folder of shards in ascending `doc_id` order. Each shard is three headerless little-endian arrays:

    NAME.tokens     unsigned 16-bit or 32-bit: the token ids of all documents in the shard
    NAME.offsets    unsigned 64-bit: each document's start offset in tokens, then the last document's end offset
    NAME.docs       signed 64-bit: each document's id

The Parquet table `manifest` lists each shard with its `base`, the total token count of all preceding shards. Each task
attempt uses a unique file name and the manifest is written last, so files orphaned by lost or retried tasks are
never read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress
from string import ascii_letters
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm.frames import task_count, count_text_bytes, materialization_scope
from farehouse.llm.ragged import Ragged, prefix_sums, run_starts
from farehouse.llm.words import WordCache, blocks, split_words, select_texts
from farehouse.operators.running import running_total
from farehouse.sources.paths import StoragePath

SHARD_TEXT_BYTES = 64 * 2**20
IDS_PER_READ = 2**21
WORDS_PER_CALL = 500
TEXTS_PER_CALL = 64
MISSING_ID = -(2**63)

_PLAIN_WORD = re.compile("[A-Za-z]+[.,]?")
_SHARD_SCHEMA = "shard int, name string, id_bytes int, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: the path to a `tokenizers` file and the end-of-document token id.

    `by_word` encodes each distinct word once per task, which gives the same ids several times faster. It requires a
    tokenizer that discards whitespace, never uses context across it, and treats a run of ASCII letters as a single
    pre-token, separate from any trailing comma or full stop. `load` validates this on a sample.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        sample = pa.array(
            [
                f" Two  words,\n\t3 more's {ascii_letters}. ",
                *(f"x{text.lower()}x" for text in added),
            ]
        )
        if self.by_word and not np.array_equal(
            *(_make_encoder(tokenizer, mode)(sample).values for mode in (True, False))
        ):
            raise ValueError(
                f"{self.tokenizer_path} gives other ids when it is applied word by word"
            )
        return tokenizer


def _make_encoder(tokenizer: Tokenizer, by_word: bool) -> Callable[[pa.Array], Ragged]:
    def encode_words(words: list[str]) -> pa.Array:
        is_plain = np.array(
            [_PLAIN_WORD.fullmatch(word) is not None for word in words], bool
        )
        joined = " ".join(compress(words, is_plain))
        tokenize = tokenizer.model.tokenize
        normalised = (
            joined
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(joined)
        ).split()
        pre_tokenized = (
            (word,) if word.isalpha() else (word[:-1], word[-1]) for word in normalised
        )
        plain_ids = [
            [token.id for part in parts for token in tokenize(part)]
            for parts in pre_tokenized
        ]
        fallback_ids = encode_joined(list(compress(words, ~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [pa.array(plain_ids, fallback_ids.type), fallback_ids]
        ).take(indices)

    def encode_joined(words: list[str]) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        word_indices = [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL]
            # Join the words so that the normaliser and pre-tokenizer, which are much of the cost, run once per chunk.
            encoded = tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in chunk])
            ids.append(np.array(encoded.ids, np.uint32))
            word_indices.append(
                start
                + np.searchsorted(
                    word_ends, [pos for pos, _ in encoded.offsets], "right"
                )
            )
        lengths = np.bincount(np.concatenate(word_indices), minlength=len(words))
        return Ragged(np.concatenate(ids), prefix_sums(lengths)).to_arrow()

    cache = WordCache(encode_words)

    def encode_by_word(texts: pa.Array) -> Ragged:
        word_ids, vocabulary = split_words(texts)
        return word_ids.expand(Ragged.from_arrow(cache(vocabulary)))

    def encode_full_texts(texts: pa.Array) -> Ragged:
        chunks = (
            texts[start : start + TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        encoded = chain.from_iterable(
            tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        ids = [np.array(encoded_text.ids, np.uint32) for encoded_text in encoded]
        return Ragged(
            np.concatenate(ids), prefix_sums([len(token_ids) for token_ids in ids])
        )

    return encode_by_word if by_word else encode_full_texts


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize every row into a new dataset in `folder`, which must be accessible to all executors through PyArrow.

    A null or empty text is encoded as just the end id. Rows with duplicate ids are all written, in deterministic order,
    and a heavily duplicated row may span shards. Rows with a null id sort first and are stored as `MISSING_ID`.
    """
    spark = documents.sparkSession
    root = StoragePath(spark, folder).absolute()
    if (root / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    location = str(root.mkdir())
    tokenizer = encoding.load()
    id_bytes = 2 if max(encoding.end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer.to_str())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = blocks(batches)
        if (first_block := next(texts, None)) is not None:
            encode = _make_encoder(
                Tokenizer.from_str(broadcast_tokenizer.value), encoding.by_word
            )
            yield _write_shard(
                location, chain([first_block], texts), encode, encoding.end_id, id_bytes
            )

    texts = select_texts(documents)
    n_shards = task_count(spark, count_text_bytes(texts), shard_text_bytes)
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        n_shards, *sort_keys, "origin"
    )
    with materialization_scope(spark) as materialize:
        shards = materialize(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _SHARD_SCHEMA
            )
        )
        cumulative = running_total(
            shards, [], ["shard"], F.shiftright("shard", 10), "n_tokens"
        )
        manifest = cumulative.select(
            *shards.columns, (F.col("running_total") - F.col("n_tokens")).alias("base")
        )
        manifest.write.parquet(f"{location}/manifest")


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path for PyArrow. Hadoop does not percent-encode local paths, so they are not parsed as URIs."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(location)


def _write_shard(
    location: str,
    texts: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], Ragged],
    end_id: int,
    id_bytes: int,
) -> pa.RecordBatch:
    file_system, folder = _resolve_file_system(location)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex[:12]}"
    n_docs = n_tokens = 0
    with (
        file_system.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        file_system.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        file_system.open_output_stream(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for block in texts:
            ids = encode(block["text"])
            tokens_file.write(
                np.insert(ids.values, ids.offsets[1:], end_id).astype(f"<u{id_bytes}")
            )
            offsets_file.write((n_tokens + np.cumsum(ids.lengths + 1)).astype("<u8"))
            docs_file.write(
                block["doc_id"].fill_null(MISSING_ID).to_numpy().astype("<i8")
            )
            n_docs += len(block)
            n_tokens += len(ids.values) + len(block)
    row = [np.int32([shard_id]), [name], np.int32([id_bytes]), [n_docs], [n_tokens]]
    return pa.record_batch(row, ["shard", "name", "id_bytes", "n_docs", "n_tokens"])


def _read_shard(location: str, shard: dict) -> Iterator[tuple[dict, Ragged]]:
    """Yield a shard's document columns and token ids in chunks. Local files use mmap; others use range reads."""
    file_system, folder = _resolve_file_system(location)
    path = f"{folder}/{shard['name']}"
    id_bytes = shard["id_bytes"]
    with (
        file_system.open_input_file(f"{path}.tokens") as tokens_file,
        file_system.open_input_file(f"{path}.offsets") as offsets_file,
        file_system.open_input_file(f"{path}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        if (
            tokens_file.size() != shard["n_tokens"] * id_bytes
            or not len(doc_ids) == len(offsets) - 1 == shard["n_docs"]
        ):
            raise ValueError(
                f"The files of {path} do not have the sizes that the manifest gives"
            )
        chunk_starts = run_starts(offsets[:-1] // IDS_PER_READ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(doc_ids)]):
            bounds, chunk_doc_ids = offsets[start : end + 1], doc_ids[start:end]
            ids = np.frombuffer(
                tokens_file.read_buffer(int(bounds[-1] - bounds[0]) * id_bytes),
                f"<u{id_bytes}",
            )
            columns = {
                "doc_id": pa.array(chunk_doc_ids, mask=chunk_doc_ids == MISSING_ID),
                "start": shard["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield columns, Ragged(ids, bounds - bounds[0])


def _scan_shards(
    spark: SparkSession,
    folder: str,
    name: str,
    sql_type: str,
    value: Callable[[Ragged], pa.Array],
) -> DataFrame:
    location = str(StoragePath(spark, folder).absolute())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns, ids in _read_shard(location, shard):
                yield pa.record_batch({**columns, name: value(ids)})

    manifest = spark.read.parquet(f"{location}/manifest")
    partitioned = manifest.repartitionById(max(1, manifest.count()), "shard")
    return partitioned.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, {name} {sql_type}"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`, including the end id."""
    return _scan_shards(
        spark,
        folder,
        "ids",
        "array<long>",
        lambda ids: ids.holding(ids.values.astype(np.int64)).to_arrow(),
    )


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but replace `ids` with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(ids: Ragged) -> pa.Array:
        ids_uint32 = ids.holding(ids.values.astype("<u4"))
        return pa.array(
            [zlib.crc32(ids_uint32[row]) for row in range(len(ids_uint32))], pa.int64()
        )

    return _scan_shards(spark, folder, "ids_crc32", "long", compute_checksums)
