import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, replace_random_words
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.session import materialize


def test_each_stage_handles_its_target_document(spark, shop):
    corpus_df = read_corpus_table(spark, shop)
    high_quality_df = corpus_df.join(
        read_corpus_table(spark, shop, "labels").filter("quality = 1"), "doc_id"
    )
    digit_free_texts = sorted(
        {
            row.text
            for row in high_quality_df.filter("n_chars > 2000").collect()
            if not re.search("[0-9]", row.text)
        }
    )
    # Reversing the word order preserves the quality statistics and removes any benchmark overlap.
    texts = [" ".join(text.split(" ")[::-1]) for text in digit_free_texts[::8][:5]]
    benchmark_text = read_corpus_table(spark, shop, "benchmark").first().text
    input_texts = [
        texts[0],
        texts[1],
        texts[2].replace(" ", "### "),
        replace_random_words(texts[1], 1, 2),
        f"{texts[3]} {benchmark_text}",
    ]
    # The email address is fictitious.
    input_texts.append(f"{texts[4]} jo@mail.example.org")
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in enumerate(input_texts)
        ],
        corpus_df.schema,
    )

    rows_by_stage = {}
    for name, stage in STAGES:
        assert docs_df.dtypes == corpus_df.dtypes
        docs_df = materialize(stage(spark, docs_df, shop), name)
        rows_by_stage[name] = sorted(docs_df.collect())
    assert [row.doc_id for row in rows_by_stage["quality"]] == [0, 1, 3, 4, 5]
    assert [row.doc_id for row in rows_by_stage["near_duplicates"]] == [0, 1, 4, 5]
    assert [row.doc_id for row in rows_by_stage["decontamination"]] == [0, 1, 5]
    assert [row.text for row in rows_by_stage["personal_data"]] == [
        texts[0],
        texts[1],
        f"{texts[4]} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["mixing"])
    assert set(Counter(row.doc_id for row in rows_by_stage["mixing"]).values()) == {
        1,
        2,
    }


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    with_other_cases, shop, name, rows
):
    def check(spark, name, rows):
        docs_df = create_documents_df(spark, rows).withColumn("copy", F.lit("other"))
        result_df = materialize(dict(STAGES)[name](spark, docs_df, shop), name)
        assert result_df.columns == docs_df.columns
        assert set(result_df.select("doc_id", "text").collect()) <= set(rows)

    with_other_cases(check)


def test_full_pipeline_samples_each_text_at_most_twice(spark, sample_data):
    mixed_rows = run(spark, str(sample_data / "sf0.001")).collect()
    assert max(Counter(row.text for row in mixed_rows).values()) == 2
    assert not any("@" in row.text or "###" in row.text for row in mixed_rows)
