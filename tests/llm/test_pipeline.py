import pytest

import corpus_pipeline
from farehouse.llm.frames import stored
from farehouse.llm.token_files import read_token_files
from farehouse.operators.frames import create_local_df
from tests.comparing import rows, values
from tests.llm.corpus import documents, replace_words, generate_text

BENCHMARK_ITEM = generate_text("item", 40, 300)
CLEAN_TEXTS = [generate_text(n, 200, 300) for n in range(60)]
# Synthetic bad documents, each meant to be removed by a specific stage.
JUNK, EMPTY, COPY, NEAR_COPY, LEAK = range(100, 105)
REJECTED_TEXTS = {
    JUNK: " ".join(f"zz{n}###" for n in range(200)),
    EMPTY: None,
    COPY: CLEAN_TEXTS[0],
    NEAR_COPY: replace_words(CLEAN_TEXTS[1], [100]),
    LEAK: f"{generate_text('host', 200, 300)} {BENCHMARK_ITEM}",
}


def write_inputs(spark, data_dir, corpus):
    labels_df = create_local_df(
        spark, [(n, 1) for n in range(50)] + [(51, None)], "doc_id long, quality int"
    )
    benchmark_df = create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    for name, df in {
        "documents": corpus,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def corpus(spark):
    edge_case_rows = [(60, generate_text("rare", 200, 300), None, None)] * 2 + [
        (None, CLEAN_TEXTS[2], "en", "web")
    ]
    long_doc = (61, generate_text("long", 30_000, 300), "en", "books")
    return documents(
        spark,
        CLEAN_TEXTS,
        [
            *edge_case_rows,
            long_doc,
            *((doc_id, text, "en", "web") for doc_id, text in REJECTED_TEXTS.items()),
        ],
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path, corpus):
    data_dir = write_inputs(spark, tmp_path, corpus)
    docs_df = corpus
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == corpus.dtypes
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage["quality_classifier"] == [
        *range(61),
        60,
        61,
        COPY,
        NEAR_COPY,
        LEAK,
    ]
    assert ids_by_stage["jaccard_join"] == [*range(62), LEAK]
    assert ids_by_stage["decontamination"] == [*range(62)]
    assert ids_by_stage["source_mixing"].count(60) == 3 and set(
        ids_by_stage["source_mixing"]
    ) <= set(range(62))

    index_df = corpus_pipeline.write_tokens(
        spark, docs_df, data_dir, str(tmp_path / "tokens")
    )
    assert [doc_id for _, doc_id in rows(index_df, "start", "doc_id")] == ids_by_stage[
        "source_mixing"
    ]
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == docs_df.count()


def test_empty_corpus_produces_empty_token_index(spark, tmp_path):
    index_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark))
    )
    assert (
        index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and index_df.isEmpty()
    )
