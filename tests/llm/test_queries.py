"""Test queries on sample data against reference SQL where possible, otherwise held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.__main__ import main
from shelfcast.llm.tables import SCHEMAS, read_corpus_table
from shelfcast.sources.tables import table_path
from tests.support import assert_same_table, sample_data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = sample_data_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        assert_same_table(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_language_detection_accuracy_on_held_out_data(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert joined_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark):
    data_dir = sample_data_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(joined_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.03


def test_cli_assigns_all_documents_to_balanced_shards(spark, home):
    main(
        ["shard_assignment", f"--data={sample_data_dir('sf0.01')}", f"--output={home}"]
    )
    shards = (
        spark.read.parquet(home)
        .groupBy("shard")
        .agg(count("*"), F.sum("size"))
        .collect()
    )
    _, counts, sizes = zip(*shards)
    assert (len(shards), sum(counts)) == (8, 1000)
    assert max(sizes) < 1.1 * min(sizes)
