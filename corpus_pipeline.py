"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. All but the last return the columns of ``documents``. Null text is
treated as empty, ids may be null or duplicated, extra columns pass through, and empty input produces empty output.
No stage truncates long documents when reading them.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.minhash import drop_near_duplicates
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.quality import fit_quality_model
from tallyworks.llm.suffix_dedup import remove_repeated_passages
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.tokens import Tokenizer
from tallyworks.scratch import resolve_store_path, workspace
from tallyworks.session import build_session
from tallyworks.sources.versions import Versions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the ``labels`` table. Without labels, keep all rows.

    Long documents are scored in full, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together.
    """
    return fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates.

    Long documents are shingled in full. Ties on id go to the lowest text digest, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte passage, drop documents that become empty, and recompute ``n_chars``.

    Long documents are searched in full. All occurrences are removed, including the first and those in duplicate rows.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the ``benchmark`` table.

    Long documents are indexed in full, the threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences, each with at most one chunk from any source or text.

    Near duplicates are removed upstream. Long documents span several sequences; equal-sized chunks are ordered by hash.
    """
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each output is published as a Parquet version under the stage's name in ``store``, which defaults to a new
    directory in ``spark.checkpoint.dir``. Published stages are skipped, so an interrupted run can be resumed; use a
    different store for different input. Partial output from a killed run is neither read nor deleted.
    """
    store = resolve_store_path(spark, store, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        stage_store = Versions(spark, f"{store}/{name}")
        resuming = resuming and bool(stage_store.history())
        if not resuming:
            with workspace(spark), stage_store.new() as output_path:
                stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(stage_store.current())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
