"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns rows in the ``documents`` schema. See the
operator each stage calls for how it handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import drop_contaminated_documents
from tallyhouse.llm.execution import reduce_scratch_usage
from tallyhouse.llm.packing import assemble_sequences, pack
from tallyhouse.llm.quality import fit_quality_rules
from tallyhouse.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    read_table,
    training_pieces,
)
from tallyhouse.llm.repeats import deduplicate_substrings
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping one lowest-id document per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and drop documents that end up empty."""
    return deduplicate_substrings(docs, window_size=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return pack(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with reduce_scratch_usage(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    packed_chunks = run(
        SparkSession.getActiveSession() or build_session("corpus-pipeline"), args.corpus
    )
    assemble_sequences(
        packed_chunks, SEQUENCE_TOKENS, pad_id=SEQUENCE_END_ID
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
