"""Build a training mixture from raw documents: quality filtering, deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and benchmark tables. Every stage except the last returns exactly the columns of `documents`.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.jobs import load_trusted_doc_ids
from tablewright.llm.line_dedup import drop_duplicate_lines
from tablewright.llm.mixing import mix_sources, temperature_weights
from tablewright.llm.quality import fit_log_ratios, filter_by_quality
from tablewright.runtime import build_session, get_checkpoint_dir
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or dissimilar to the trusted documents."""
    return filter_by_quality(
        docs.select(COLUMNS), fit_log_ratios(docs, load_trusted_doc_ids(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document. All rows are kept, even if their text becomes empty."""
    deduped_df = drop_duplicate_lines(docs.select(COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. A document with no words forms its own cluster.

    Rows with a null ID are dropped. For duplicate IDs, the first row ordered by the remaining columns is kept.
    """
    canonical_df = (
        JaccardJoin.of(docs).components().filter(col("doc_id") == col("component_id"))
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:]))
    retained_df = docs.select(COLUMNS).join(canonical_df, "doc_id", "semi")
    return retained_df.withColumn("place", row_number).filter("place = 1").drop("place")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs contaminated by a benchmark item, and rows with a null ID, which cannot be checked."""
    contaminated_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return (
        docs.select(COLUMNS)
        .dropna(subset="doc_id")
        .join(contaminated_df, "doc_id", "anti")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many documents as the input has, weighting each source by the square root of its size.

    Sources above their quota are downsampled, and those below it repeat in another `epoch`.
    `position` is the training order.
    """
    mixture_df = mix_sources(docs.select(COLUMNS), temperature_weights(docs))
    return mixture_df.filter("in_mix").select(*COLUMNS, "epoch", "position")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back.

    `output_dir` defaults to the shared checkpoint directory.
    """
    outputs = Outputs.of(
        spark, "corpus_pipeline", output_dir or get_checkpoint_dir(spark)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the mixture's document count per source."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of every stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output).groupBy(
        "source"
    ).count().orderBy(desc("count")).show()


if __name__ == "__main__":
    main()
