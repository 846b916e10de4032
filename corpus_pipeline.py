"""Transform raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Models are
trained on that directory's labelled documents and applied to `docs`. Each stage's output is
materialized in shared storage, so losing an executor recomputes only part of one stage.

The stages lower `spark.sql.execution.arrow.maxBytesPerBatch` unless the session already sets it.
`run` restores the setting; a stage called directly cannot, because its result is evaluated lazily.

Run as a script to write assembled training sequences: `corpus_pipeline.py --data FOLDER --output FOLDER`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from cartilha.llm.frames import repartition_if_small
from cartilha.llm.near_duplicates import drop_near_duplicates
from cartilha.llm.packing import assemble_sequences, pack_documents
from cartilha.llm.quality import fit_quality_model, score_quality
from cartilha.llm.queries import load_multilingual_vocabulary, load_packing_vocabulary
from cartilha.llm.secret_scan import mask_secrets, fit_baseline_model
from cartilha.llm.toxicity import fit_toxicity_model, score_toxicity
from cartilha.runtime import overridden, materialize_as_parquet
from cartilha.session import cluster_session, local_session
from cartilha.sources.files import Location
from cartilha.sources.tables import read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each Arrow batch sent to Python has several copies in memory, all outside the executor's heap.
_ARROW_BATCH_BYTES = 6 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate, and those without text."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(_nest_row_with_text(docs), model).filter("kept").select("doc.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic. Null text is scored as an empty string."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_nest_row_with_text(docs), model)
        .filter(col("predicted") == 0)
        .select("doc.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Documents with no words are always kept."""
    return drop_near_duplicates(_repartition_with_arrow_limit(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping documents, and recompute `n_chars` (null for null text)."""
    model = fit_baseline_model(spark, load_multilingual_vocabulary().common_words())
    masked = mask_secrets(repartition_if_small(docs), model, path="source")
    return masked.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk with its token ids."""
    chunks = pack_documents(
        _repartition_with_arrow_limit(docs), load_packing_vocabulary()
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks (empty if none pass)."""
    docs = read_table(spark, sf_dir, "documents")
    with overridden(spark, {ARROW_BATCH_SETTING: _get_arrow_batch_bytes(spark)}):
        for _, stage in STAGES:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run all stages and write the padded sequences, creating a session if `spark` is not provided."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences, as Parquet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(arguments)
    spark = spark or (local_session(args.local) if args.local else cluster_session())
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _get_arrow_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def _repartition_with_arrow_limit(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit and repartition small inputs across all cores."""
    docs.sparkSession.conf.set(
        ARROW_BATCH_SETTING, _get_arrow_batch_bytes(docs.sparkSession)
    )
    return repartition_if_small(docs)


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct alongside `text`, so scoring cannot overwrite input columns."""
    return _repartition_with_arrow_limit(docs).select(struct("*").alias("doc"), "text")


if __name__ == "__main__":
    main()
