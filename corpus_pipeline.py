"""Convert raw documents into packed training sequences.

The pipeline filters by quality, filters by language, removes near-duplicates, and packs the
remaining documents. Each stage writes a Parquet table to the cluster's shared directory for the
next stage to read, so losing an executor requires recomputing at most part of one stage.

The filters preserve all input columns, regardless of their names. Every stage returns empty output
for empty input, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from featuresweep.llm.jaccard_join import cluster_by_jaccard
from featuresweep.llm.language import LanguageIdentifier
from featuresweep.llm.packing import assemble_sequences
from featuresweep.llm.quality import MIN_SCORE, QualityClassifier
from featuresweep.llm.queries import build_training_pieces
from featuresweep.llm.session import corpus_job
from featuresweep.llm.tables import read_corpus_table
from featuresweep.operators.joins import broadcast_if_small
from featuresweep.session import start_session
from featuresweep.sources.workspace import materialize, materialize_with_size


@corpus_job
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    The score threshold is inclusive. Null texts are scored as empty strings, and duplicate rows are
    kept or dropped together. If no document is labelled, all documents are kept.
    """
    classifier = QualityClassifier.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score("text") >= MIN_SCORE)


@corpus_job
def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, using an identifier trained on ``lang``.

    Texts that are null, empty, have no letters or tie between languages are dropped. A null
    ``lang`` does not exclude a row, unless all values are null and no language can be learned.
    Duplicate rows are kept or dropped together.
    """
    return docs.filter(~LanguageIdentifier.fit(docs).identify("text").ambiguous)


@corpus_job
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    Documents with no words or a null id match nothing and are kept. Rows that share an id are
    deduplicated to a single row if any of them is retained.
    """
    clusters = cluster_by_jaccard(docs, n_words=5, threshold=0.8).filter(
        "doc_id IS NOT NULL"
    )
    dedup_flags = clusters.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS leads"), expr("count(*) > 1 AS repeats")
    )
    duplicate_ids, count = materialize_with_size(
        dedup_flags.filter("repeats OR NOT leads")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids, count), "doc_id", "anti"
    ).select(docs["*"])
    retained_ids = duplicate_ids.filter("leads")
    if retained_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(
        broadcast_if_small(retained_ids, count), "doc_id", "semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max(struct(docs["*"])).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


@corpus_job
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; null or empty texts emit only an end token."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", keep_one_per_group),
    ("packing", pack),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequence pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="folder or URI of the documents and their labels"
    )
    parser.add_argument("result", help="new Parquet table for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills the last sequence"
    )
    args = parser.parse_args(argv)
    spark = start_session("corpus_pipeline")
    assemble_sequences(run(spark, args.input_dir), args.pad_id).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
