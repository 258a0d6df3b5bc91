"""Test that each pipeline stage removes only the rows it targets. The toxic word is synthetic."""

from pyspark.sql.functions import col, when

import corpus_pipeline
from shelfcast.llm.tables import SCHEMAS
from shelfcast.sources.staging import materialize
from shelfcast.sources.tables import table_path
from tests.llm.support import (
    documents,
    replace_words,
    near_duplicates_with_different_footers,
    generate_text,
)
from tests.support import rows_of


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )


def test_each_stage_removes_only_expected_documents(spark, home):
    benchmark_text = generate_text(999, 30)
    long_text = generate_text(998, 30_000)
    rows = [
        (n, replace_words(generate_text(n, 60), {} if n % 5 else {n % 60: "grobnak"}))
        for n in range(150)
    ]
    rows += [(200, f"{rows[1][1]}\n"), (201, replace_words(rows[2][1], {59: "x"}))]
    rows += [
        (202, f"{long_text} {benchmark_text}"),
        (203, None),
        (204, ""),
        rows[3],
        (None, "no id"),
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(120)]
    write_tables(spark, home, labels=labels, benchmark=[(1, benchmark_text)])

    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") % 2 == 0, "en"))
    remaining_ids = {doc_id for doc_id, _ in rows}
    removed_by_stage = [{None, *range(0, 150, 5)}, {1, 204}, {201}, {202}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        filtered_df = materialize(stage(spark, docs, home), name)
        remaining_ids -= removed_ids
        assert filtered_df.columns == docs.columns
        assert {row.doc_id for row in filtered_df.collect()} == remaining_ids, name
        docs = filtered_df
    assert docs.count() == len(remaining_ids)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, home)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_deduplicates_article_with_different_boilerplate_footers(spark, home):
    docs = documents(spark, near_duplicates_with_different_footers())
    deduped_df = corpus_pipeline.remove_near_copies(spark, docs, home)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, *range(2, 10)]


def test_empty_tables_pass_through_all_stages(spark, home):
    write_tables(spark, home, documents=[], labels=[], benchmark=[])
    assert rows_of(corpus_pipeline.run(spark, home)) == []
