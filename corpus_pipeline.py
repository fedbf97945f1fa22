"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the previous stage's output. All but the last preserve the input columns, so
extra columns pass through regardless of their names. Null text is treated as empty, and empty input
produces no batches. Each row is treated as a separate document, even if its `doc_id` is null or
duplicated.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm.corpus import read_table
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.line_dedup import drop_duplicate_lines
from footfall.llm.packing import pack_documents
from footfall.llm.quality_classifier import drop_low_quality, training_labels
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.token_counts import read_vocabulary
from footfall.session import build_session
from footfall.sinks import files
from footfall.sinks.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently duplicated line in only one document and update `n_chars` if present."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and batch the sequences by length."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def resolve_stage_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of a stage's completed output, or an unused path to write it to.

    The default is `output/<name>`. Existing output is never overwritten: if an interrupted run
    left that directory without a `_SUCCESS` marker, try `<name>.2`, and so on.
    """
    path, attempt = f"{output}/{name}", 1
    while files.exists(spark, path) and not files.exists(spark, f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{output}/{name}.{attempt}"
    return path


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's output to the path from `resolve_stage_path` and return the final result.

    The batches reference the texts in the preceding stage's output. To resume an interrupted run,
    call again with the same `output`; completed stages are loaded instead of recomputed.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = resolve_stage_path(spark, output, name)
        if not files.exists(spark, path):
            stage(spark, df, sf_dir).write.parquet(path)
        df = spark.read.parquet(path)
    return df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, writing to a new directory under the shared scratch directory."""
    return write_stages(spark, sf_dir, scratch_folder(spark))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    arguments = parser.parse_args()
    write_stages(build_session(), arguments.corpus, arguments.output)
