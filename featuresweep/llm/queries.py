"""Jobs that apply each corpus operator to the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, size

from featuresweep.llm.byte_bpe import ByteBpe
from featuresweep.llm.embedding_dedup import deduplicate_embeddings
from featuresweep.llm.jaccard_join import cluster_by_jaccard
from featuresweep.llm.language import LanguageIdentifier
from featuresweep.llm.licenses import scan_licenses
from featuresweep.llm.packing import pack_documents
from featuresweep.llm.quality import MIN_SCORE, QualityClassifier
from featuresweep.llm.session import corpus_job
from featuresweep.llm.tables import read_corpus_table
from featuresweep.llm.token_counts import token_count
from featuresweep.llm.vocabularies import Tokenizer, vocabulary_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("mit license", "apache license", "general public license")
# Predicates for the rows held out of each classifier's training set to measure its accuracy.
HELD_OUT_FOR_QUALITY = "crc32(string(doc_id)) % 5 = 0"
HELD_OUT_FOR_LANGUAGE = "crc32(string(doc_id)) % 4 = 2"


@corpus_job
def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.98 and keep one per cluster."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return deduplicate_embeddings(embeddings, min_cosine=0.98, label_column="label")


@corpus_job
def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over ``limit`` tokens."""
    tokenizer = Tokenizer.from_file(
        spark, vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", counts.n_tokens > limit)


@corpus_job
def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for auditing a tokenised corpus.

    ``ids_sha256`` hashes the comma-separated decimal token ids. ``decoded_sha256`` hashes the
    decoded bytes and matches the original text's digest if the round trip is lossless.
    """
    codec = ByteBpe.from_file(spark, vocabulary_path(ENCODING_RANKS, tokenizer_dir))
    documents = read_corpus_table(spark, input_dir, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        expr("sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


@corpus_job
def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licences mentioned in each document and how restrictive they are (``score``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the matches of
    ``BASE_PHRASES``; ``labels`` covers all notices and SPDX tags.
    """
    documents = read_corpus_table(spark, input_dir, "documents")
    scans = documents.select("doc_id", scan_licenses("text").alias("scan"))
    base_notices = F.filter(
        "scan.notices", lambda notice: notice.phrase.isin(*BASE_PHRASES)
    )
    return scans.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "scan.n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(scan.labels, ',') AS labels",
        "scan.restriction AS score",
    )


@corpus_job
def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document.

    ``predicted`` is 1 for scores of at least ``MIN_SCORE``; ``held_out`` flags the 20% holdout set.
    """
    documents = read_corpus_table(spark, input_dir, "documents")
    labels = read_corpus_table(spark, input_dir, "labels").filter(
        f"NOT {HELD_OUT_FOR_QUALITY}"
    )
    score = QualityClassifier.fit(documents, labels).score("text")
    return documents.select("doc_id", score.alias("score")).selectExpr(
        "doc_id",
        f"{HELD_OUT_FOR_QUALITY} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )


@corpus_job
def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every document's language.

    ``held_out`` flags the 25% holdout set; ``ambiguous`` flags texts that match no single language.
    """
    documents = read_corpus_table(spark, input_dir, "documents")
    identifier = LanguageIdentifier.fit(
        documents.filter(f"NOT {HELD_OUT_FOR_LANGUAGE}")
    )
    return documents.select(
        "doc_id", identifier.identify("text").alias("found")
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT_FOR_LANGUAGE} AS held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.ambiguous",
    )


@corpus_job
def shingle_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return cluster_by_jaccard(documents, n_words=4, threshold=0.85)


@corpus_job
def curve_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return a manifest of each piece's position and token id checksum."""
    pieces = build_training_pieces(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return pieces.drop("ids")


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning pieces with their ``ids`` and CRC-32."""
    path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    tokenizer = Tokenizer.from_file(documents.sparkSession, path)
    return pack_documents(documents, tokenizer, END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
