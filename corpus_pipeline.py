"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
``documents``, their ``labels`` and ``benchmark``. Every stage but the last preserves its input
columns. Null text is treated as empty, extra columns are passed through, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.decontamination import split_question_answer, drop_leaks
from pinglake.llm.jobs import read_corpus_table, pack_documents, build_toxicity_model
from pinglake.llm.personal_data import mask_pii
from pinglake.llm.simhash import drop_near_duplicates
from pinglake.llm.toxicity import drop_toxic
from pinglake.sources.tables import repartition_if_small
from pinglake.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop ``docs`` scoring 0.5 or higher."""
    model = build_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    return drop_toxic(repartition_if_small(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(
        repartition_if_small(docs),
        split_question_answer(read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changes."""
    return mask_pii(repartition_if_small(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and assign each chunk a position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
