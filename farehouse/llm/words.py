"""Word tokenization, term normalization and n-gram hashing for Spark expressions and Arrow batches.

Within a task, texts are tokenized and dictionary-encoded with Arrow, so per-word computations run once per distinct
word rather than once per occurrence.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.ragged import Ragged, prefix_sums, run_starts

WORD = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20

_LONG_WORD_BYTES = 32


def text_or_empty() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` column and any `extra_cols`."""
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized blocks of at most `BLOCK_BYTES` plus one text to bound task memory."""
    for batch in batches:
        byte_offsets = prefix_sums(pc.binary_length(batch["text"]).to_numpy() + 1)
        num_blocks = byte_offsets[-1] // BLOCK_BYTES + 1
        starts = run_starts(
            byte_offsets[:-1] * num_blocks // max(byte_offsets[-1], 1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_blocks(
    texts: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each block of texts. `func` must return a mapping of output column names to arrays."""
    return texts.mapInArrow(
        lambda batches: (pa.record_batch(func(block)) for block in blocks(batches)),
        schema,
    )


def dictionary_encode(token_lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings, returning the indices and the vocabulary of distinct strings."""
    encoded = token_lists.flatten().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(),
            prefix_sums(token_lists.value_lengths().to_numpy()),
        ),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenize each text into `WORD` matches and encode them with `dictionary_encode`."""
    words, vocabulary = dictionary_encode(pc.ascii_split_whitespace(texts))
    empty_index = vocabulary.index("").as_py()
    return (
        words if empty_index < 0 else words.where(words.values != empty_index)
    ), vocabulary


def split_terms(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenize each text into lowercase, NFKC-normalized alphanumeric terms, encoded as in `split_words`."""
    words, vocabulary = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
    terms, vocabulary = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    )
    return words.expand(terms), vocabulary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_encoded_words(words: Ragged, vocabulary: pa.Array) -> Ragged:
    """Return a 64-bit hash of each dictionary-encoded word."""
    return words.holding(hash_strings(vocabulary)[words.values])


def extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Mix one more word into each sequence hash, using the SplitMix64 shifts and multipliers."""
    mixed = hashes + words + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each `WORD` match, reading eight bytes at a time directly from the text buffer."""
    text_offsets = prefix_sums(pc.binary_length(texts).to_numpy() + 9)
    padded = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" " * 7, b" ")
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        mixed = extend_hashes(
            np.uint64(offset), uint64_view[starts[pending] + offset] << excess_bits
        )
        hashes[pending] = extend_hashes(hashes[pending], mixed)
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return Ragged(hashes, np.searchsorted(starts, text_offsets))


def ngram_hashes(words: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Hash each n-gram of hashed words. With `keep_short`, a non-empty row of fewer than `n` words yields one hash."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.zeros(len(words.values), np.uint64)
    for offset in range(n):
        hashes = np.where(
            remaining > offset,
            extend_hashes(hashes, np.roll(words.values, -offset)),
            hashes,
        )
    is_ngram_start = remaining >= n
    if keep_short:
        is_ngram_start[words.offsets[:-1][words.lengths > 0]] = True
    return words.holding(hashes).where(is_ngram_start)


class WordCache:
    """Cache the result of `compute` for each word. The cache is cleared once it exceeds `MAX_CACHE_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > MAX_CACHE_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        vocabulary = vocabulary.cast(pa.large_string())
        # Build the hash table from the block's small vocabulary and probe it with the much larger cache.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, self._compute(new_words.to_pylist())]
        )
        return self._results.take(cache_indices)
