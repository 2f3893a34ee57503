"""Corpus jobs. Each applies one operator to a full table in a data directory and returns a result for every row."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.html_text import extract_main_text
from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.language_model import score_documents
from tablewright.llm.line_dedup import drop_duplicate_lines
from tablewright.llm.mixing import mix_sources, temperature_weights
from tablewright.llm.quality import fit_log_ratios, evaluate_quality
from tablewright.llm.secret_scan import BASE_RULES, find_secrets
from tablewright.sources.tables import read_table


def get_equivalent_sql(job_name: str) -> str:
    """Return a DuckDB query that reproduces a job's result, or those of its columns expressible in SQL."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def load_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and non-toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & (col("toxic") == 0))
        .select("doc_id")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a SHA-256 digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each raw web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the documents for training, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate component (shingle Jaccard similarity >= 0.75)."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with changed values, and list the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    matches_by_doc = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    contaminated_docs = matches_by_doc.agg(
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        docs.select("doc_id")
        .join(contaminated_docs, "doc_id", "left")
        .select(
            "doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality using count-based heuristics and its similarity to the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_log_ratios(docs, load_trusted_doc_ids(spark, data_dir))
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return per-document line counts and a digest of the remaining text."""
    deduplicated = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
