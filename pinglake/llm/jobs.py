"""Jobs that run the corpus operators with production settings on the tables in a data directory.

A job's ``vocabulary`` argument is the path passed to `tokens.load_tokenizer`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pinglake.llm.decontamination import split_question_answer, find_leaks
from pinglake.llm.language import identify_languages, train_language_model
from pinglake.llm.neighbours import build_index, search
from pinglake.llm.packing import pack_pieces
from pinglake.llm.personal_data import BASE_PII_TYPES, find_pii_spans
from pinglake.llm.simhash import near_duplicate_groups
from pinglake.llm.tokens import load_tokenizer, tokenize_into_pieces, with_token_counts
from pinglake.llm.toxicity import (
    ToxicityModel,
    sample_labelled_texts,
    train_toxicity,
    with_toxicity,
)
from pinglake.llm.training_files import write_training_files
from pinglake.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from pinglake.sources.tables import repartition_if_small, table_path
from pinglake.workspace import new_run_folder

SEQUENCE_TOKENS = 2048
# Token id appended to each document in packed sequences.
SEPARATOR_ID = 1
# Above this padding ratio, pieces are split even if they would fit in a sequence.
MAX_PADDING = 0.01
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items leaked into each document, with question and answer overlaps."""
    items = split_question_answer(read_corpus_table(spark, data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), items)


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, vocabulary: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    tokenizer = load_tokenizer(spark, vocabulary)
    counts = with_token_counts(_read_documents(spark, data_dir), tokenizer, limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint, "component_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = train_language_model(_read_documents(spark, data_dir))
    return identify_languages(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages")), model
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out test set."""
    model = build_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = with_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``documents`` with the labels in ``data_dir``, excluding the 20% holdout."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return train_toxicity(sample_labelled_texts(documents, labels))


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the ``k`` nearest to each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).drop("url")


def training_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents to ``output`` as packed token id matrices and return what was written."""
    tokenizer = load_tokenizer(spark, vocabulary)
    return write_training_files(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer,
        output or new_run_folder(spark, "training-files"),
        tokenizer.added_ids["<|endoftext|>"],
        SEQUENCE_TOKENS,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).drop("ids")


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize and pack ``documents``, returning the `packed_pieces` columns followed by ``ids``."""
    tokenizer = load_tokenizer(documents.sparkSession, vocabulary)
    pieces = tokenize_into_pieces(
        repartition_if_small(documents), tokenizer, SEQUENCE_TOKENS, SEPARATOR_ID
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(with_checksums, SEQUENCE_TOKENS, max_padding=MAX_PADDING).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a span digest for the base PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    doc_spans = _read_documents(spark, data_dir).select(
        "doc_id", find_pii_spans("text").alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = (
    benchmark_leaks,
    token_counts,
    simhash_groups,
    page_languages,
    toxicity_scores,
    nearest_neighbours,
    url_verdicts,
    training_files,
    packed_pieces,
    personal_data_report,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
