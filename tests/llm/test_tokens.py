"""Test token counts and token files against the `tokenizers` library."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from farehouse.llm import queries, token_files
from farehouse.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from farehouse.llm.token_files import (
    Encoding,
    read_token_files,
    read_token_checksums,
    write_token_files,
)
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_sql

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it 's <|endoftext|> x<|endoftext|>y 12.5",
    f"  a{WORD_BOUNDARY_MARKER}b  ",
]
TEXTS += [generate_text(n, n) for n in range(60)]


def build_unigram_tokenizer(vocabulary):
    # Reserved tokens are named so that they never match the input text.
    reserved = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_character_handling_match_tokenizer(byte_fallback):
    rng = random.Random(0)
    for _ in range(100):
        pieces = {
            "".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(14)
        } | {WORD_BOUNDARY_MARKER}
        vocabulary = UnigramVocabulary(
            {piece: -float(rng.randint(1, 3)) for piece in sorted(pieces)},
            byte_fallback,
        )
        tokenizer = build_unigram_tokenizer(vocabulary)
        count_pieces = PieceCounter(vocabulary.scores, byte_fallback)
        for word in (
            "".join(rng.choices("aabé梦", k=rng.randint(1, 12))) for _ in range(50)
        ):
            assert count_pieces(WORD_BOUNDARY_MARKER + word) == len(
                tokenizer.encode(word)
            )


def test_document_token_counts_match_unigram_tokenizer(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    tokenizer = build_unigram_tokenizer(vocabulary)
    counts_df = count_tokens(
        documents(spark, TEXTS, [(None, "the", None, None)] * 2), vocabulary
    )
    assert rows(counts_df) == [(None, 1)] * 2 + [
        (n, len(tokenizer.encode(text or ""))) for n, text in enumerate(TEXTS)
    ]
    assert count_tokens(documents(spark), vocabulary).isEmpty()


@pytest.mark.parametrize(
    ("name", "end_id", "by_word", "dtype"),
    [
        (queries.WORD_TOKENIZER, 1, True, "<u2"),
        ("byte_bpe_50k.json", 70_000, False, "<u4"),
    ],
)
def test_token_files_contain_expected_ids_in_document_order(
    spark, tmp_path, name, end_id, by_word, dtype
):
    encoding = Encoding(queries.get_tokenizer_path(name), end_id, by_word)
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, TEXTS).orderBy("text"),
        str(output_dir),
        encoding,
        shard_text_bytes=50_000,
    )
    expected = [
        [*encoded.ids, end_id]
        for encoded in encoding.load().encode_batch([text or "" for text in TEXTS])
    ]
    starts = accumulate(map(len, expected), initial=0)
    actual = rows(read_token_files(spark, str(output_dir)))
    assert actual == [
        (doc_id, start, len(ids), ids)
        for doc_id, (ids, start) in enumerate(zip(expected, starts))
    ]

    shards = rows(spark.read.parquet(str(output_dir / "manifest")), "base", "name")
    assert len(shards) > 2
    for _, shard in shards:
        tokens = np.memmap(output_dir / f"{shard}.tokens", dtype)
        offsets = np.memmap(output_dir / f"{shard}.offsets", "<u8")
        for row, doc_id in enumerate(np.memmap(output_dir / f"{shard}.docs", "<i8")):
            assert tokens[offsets[row] : offsets[row + 1]].tolist() == expected[doc_id]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    edge_cases_df = documents(
        spark,
        more=[(5, "a", None, None)] * 2
        + [(None, None, None, None), (-1, "a a", None, None)],
    )
    write_token_files(edge_cases_df, str(tmp_path), queries.get_word_encoding())
    index_rows = rows(
        read_token_checksums(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert index_rows == [(None, 0, 1), (-1, 1, 3), (5, 4, 2), (5, 6, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(edge_cases_df, str(tmp_path), queries.get_word_encoding())

    write_token_files(
        documents(spark), str(tmp_path / "none"), queries.get_word_encoding()
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_reader_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shard = token_files._write_shard

    def fail_first_attempt(*args):
        result = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for this test")
        return result

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    write_token_files(
        documents(spark, ["a", "a a"]), str(tmp_path), queries.get_word_encoding()
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 4
    assert rows(
        read_token_checksums(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [(0, 0, 2), (1, 2, 3)]


def test_by_word_encoding_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        Encoding(
            queries.get_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True
        ).load()


def test_token_file_index_returns_checksum_per_document(spark, typical):
    texts = run_sql(typical, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    encoded_texts = (
        queries.get_word_encoding()
        .load()
        .encode_batch_fast(texts, add_special_tokens=False)
    )
    expected = [
        zlib.crc32(np.array([*encoded.ids, 1], "<u4")) for encoded in encoded_texts
    ]
    assert [
        crc
        for _, crc in rows(
            queries.token_file_index(spark, typical), "start", "ids_crc32"
        )
    ] == expected
