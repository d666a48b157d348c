"""Test plans on the sample tables against reference SQL or by accuracy on held-out rows."""

import html
import re

import pytest
from pyspark.sql.functions import col, lit, when

from lakeferry.llm import plans
from lakeferry.plans.setting import load
from tests.llm.corpora import collect_by_id
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import assert_matches_sql, to_multiset

EXPECTED_SQL_BY_PLAN = {
    plans.nearest_vectors: plans.NEAREST_VECTORS_SQL,
    plans.repeated_passages: plans.REPEATED_PASSAGES_SQL,
    plans.benchmark_leaks: plans.BENCHMARK_LEAKS_SQL,
}


@pytest.mark.parametrize("plan", EXPECTED_SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    assert_matches_sql(plan(spark, sample_dir), EXPECTED_SQL_BY_PLAN[plan], sample_dir)


def test_quality_accuracy_on_held_out_documents(spark, larger_sample_dir):
    scored_df = plans.quality_scores(spark, larger_sample_dir).join(
        load(spark, larger_sample_dir, "labels"), "doc_id"
    )
    hits_df = scored_df.filter("held_out").selectExpr(
        "quality", "int(predicted = quality) AS hit"
    )
    accuracy = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert accuracy[0] >= 0.9 and accuracy[1] >= 0.97


def test_language_id_accuracy_on_held_out_documents(spark, larger_sample_dir):
    predictions_df = plans.languages(spark, larger_sample_dir).join(
        load(spark, larger_sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    for name, column, replacement in (
        ("documents", "lang", lit("xx")),
        ("labels", "quality", 1 - col("quality")),
    ):
        corrupted_label = when(plans.held_out(), replacement).otherwise(col(column))
        load(spark, sample_dir, name).withColumn(column, corrupted_label).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for plan in (plans.quality_scores, plans.languages):
        assert to_multiset(plan(spark, str(tmp_path))) == to_multiset(
            plan(spark, sample_dir)
        )


def test_source_mix_meets_targets(spark, sample_dir):
    mixed_df = plans.source_mix(spark, sample_dir)
    assert (
        mixed_df.count() == load(spark, sample_dir, "documents").count()
        and mixed_df.filter("taken > 3 * size").isEmpty()
    )
    assert all(
        abs(row.target - row[2]) <= 0.5
        for row in mixed_df.groupBy("source", "target").sum("taken").collect()
    )


def test_near_duplicates_match_brute_force(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        plans.near_duplicates(spark, sample_dir).drop("kept")
    ) == brute_force_clusters(rows, 2)


def test_every_page_is_archived_and_its_article_extracted(spark, sample_dir):
    pages = collect_by_id(load(spark, sample_dir, "pages"))
    archived = collect_by_id(plans.archived_pages(spark, sample_dir))
    articles = collect_by_id(plans.page_articles(spark, sample_dir))
    assert archived.keys() == articles.keys() == pages.keys()
    for page_id, page in pages.items():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (articles[page_id].text, articles[page_id].n_chars) == (text, len(text))
        assert archived[page_id].payload_bytes == len(page.html.encode())


def test_license_report_counts_base_phrase_matches(spark, larger_sample_dir):
    report = collect_by_id(plans.license_report(spark, larger_sample_dir))
    labels = dict(zip(plans.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc")))
    for doc_id, text in (
        load(spark, larger_sample_dir, "documents").select("doc_id", "text").collect()
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in labels.items()
            for start, ngram in enumerate(
                zip(*(words[offset:] for offset in range(len(phrase.split()))))
            )
            if " ".join(ngram) == phrase
        }
        expected_stats = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert report[doc_id][1:6] == (
            *expected_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(report[doc_id].labels.split(","))
    assert any(row.labels != row.base_labels for row in report.values())
