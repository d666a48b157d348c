"""Plans that apply each operator to a directory of Parquet tables, called as ``plan(spark, data_dir)``, with
equivalent DuckDB queries where the result can be expressed in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, expr, length, lit

from lakeferry.llm.alignment import align_tokens, count_links, score_links
from lakeferry.llm.decontamination import MIN_ITEM_WORDS, find_leaks
from lakeferry.llm.extraction import extract_articles
from lakeferry.llm.language import identify_languages, train_language_models
from lakeferry.llm.licenses import scan_licenses
from lakeferry.llm.mixing import mix_sources
from lakeferry.llm.near_duplicates import cluster_near_duplicates
from lakeferry.llm.neighbours import quantise, top_k_join
from lakeferry.llm.quality import score_quality, train_quality
from lakeferry.llm.steps import stored
from lakeferry.llm.substrings import remove_spans, find_duplicate_spans
from lakeferry.llm.token_shards import write_token_shards
from lakeferry.llm.tokenizing import resolve_tokenizer_path
from lakeferry.llm.warc import read_archive, write_archive
from lakeferry.llm.words import word_count, split_words
from lakeferry.plans.setting import load
from lakeferry.storage.shared import create_workspace

# Licence phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def held_out() -> Column:
    """Flag documents in the 25% holdout set, which is excluded from training and used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and predict 1 when the score is at least 0.7."""
    docs = load(spark, data_dir, "documents")
    model = train_quality(docs, load(spark, data_dir, "labels").filter(~held_out()))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out(), "score", predicted)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantising in steps of 1/64."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_k_join(vectors.filter("vec_id % 20 = 0"), vectors, 20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 20 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def cycling_weights(source_no: Column) -> Column:
    return array(*map(lit, (5, 2, 1)))[source_no % 3]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with the repeating weights 5, 2, 1, and report the number of words sampled per document."""
    mix = mix_sources(load(spark, data_dir, "documents"), cycling_weights)
    word_counts_df = mix.pieces().groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (
        mix.documents.join(mix.sources, "source_no")
        .join(word_counts_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and report word counts and the remaining text's hash."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = remove_spans(
        docs.withColumn("n_words", word_count("text")), find_duplicate_spans(docs, 20)
    )
    return deduped_df.select(
        "doc_id", "n_words", split_words("text").alias("kept")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_words - size(kept) AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), kept AS (
    SELECT doc_id, word, place FROM judged
    QUALIFY NOT bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, any_value(len(words)) AS n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% word-bigram similarity, and mark the first of each cluster as kept."""
    clusters_df = cluster_near_duplicates(
        load(spark, data_dir, "documents"), width=2, threshold=0.8
    )
    return clusters_df.selectExpr("*", "doc_id = component_id AS kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items, and highest containment.

    Items short enough to match by chance are counted separately.
    """
    docs = load(spark, data_dir, "documents")
    leaks = find_leaks(docs, load(spark, data_dir, "benchmark"))
    leak_stats_df = leaks.groupBy("doc_id").agg(
        expr(f"count_if(item_words >= {MIN_ITEM_WORDS}) AS n_items"),
        expr(f"max(IF(item_words >= {MIN_ITEM_WORDS}, containment, NULL)) AS highest"),
        expr(f"count_if(item_words < {MIN_ITEM_WORDS}) AS n_short"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "highest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(highest, 0) AS containment",
            "coalesce(n_short, 0) AS n_short_items",
        )
    )


BENCHMARK_LEAKS_SQL = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), item_shingles AS (
    SELECT item_id, words, least(len(words), 5) AS width,
        list_distinct([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingles
    FROM items WHERE len(words) > 0
), texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), document_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM texts, (SELECT DISTINCT width FROM item_shingles)
), leaks AS (
    SELECT doc_id, IF(len(words) >= 8, count(*) / size, NULL) AS containment, size
    FROM document_shingles
    JOIN (SELECT item_id, words, len(shingles) AS size, unnest(shingles) AS shingle FROM item_shingles) USING (shingle)
    GROUP BY doc_id, item_id, words, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment, count(size) - count(containment) AS n_short_items
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a new shared workspace, then read it back and report each record."""
    archive_dir = create_workspace(spark, "archive").path
    write_archive(load(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact base phrase match positions, all matched labels, and highest match similarity."""
    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0) AS score",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    return extract_articles(load(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards in a new shared workspace, then read them back and report each document."""
    docs = load(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    shards = write_token_shards(
        docs,
        create_workspace(spark, "tokens").path,
        tokenizer_path,
        EOS_TOKEN_ID,
        plain_specials=False,
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on every document, and score the alignment links by their corpus-wide frequency."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)
    )
    aligned_df = align_tokens(
        load(spark, data_dir, "documents"),
        *tokenizer_paths,
        outputs=("groups", "links"),
    )
    digest_expr = "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    aligned_df = stored(aligned_df.selectExpr("* EXCEPT (groups)", digest_expr))
    scored_df = score_links(aligned_df, count_links(aligned_df)).withColumnRenamed(
        "doc_id", "rated_id"
    )
    return aligned_df.join(scored_df, expr("doc_id <=> rated_id")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
