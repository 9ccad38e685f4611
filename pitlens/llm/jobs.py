"""Jobs that run each operator over an entire corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size

from pitlens.llm.corpus import Corpus, is_held_out
from pitlens.llm.decontamination import find_contamination, split_benchmark_items
from pitlens.llm.html_extraction import extract_main_text, learn_templates
from pitlens.llm.language_id import fit_language_model, identify_languages
from pitlens.llm.license_scan import scan_licenses
from pitlens.llm.near_dedup import group_near_duplicates
from pitlens.llm.quality_classifier import fit_classifier, extract_text_features
from pitlens.llm.quality_rules import fit_log_ratios, evaluate_quality
from pitlens.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance_shards,
    with_size_and_hash,
)
from pitlens.llm.substring_dedup import remove_repeats
from pitlens.llm.tokenization import encode, load_vocabulary
from pitlens.storage import allocate_folder, materialize


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score every document's quality with a classifier trained on the non-held-out labels."""
    corpus = Corpus(spark, data_dir)
    held_out = is_held_out().alias("held_out")
    features = extract_text_features("text")
    docs = materialize(
        corpus.documents.select("doc_id", held_out, features.alias("statistics"))
    )
    labels = corpus.labels.withColumnRenamed("quality", "label").distinct()
    classifier = fit_classifier(docs.where("NOT held_out").join(labels, "doc_id"))
    scored = docs.select(
        "doc_id", "held_out", classifier.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the non-held-out documents."""
    docs = Corpus(spark, data_dir).documents
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the base quality rules and similarity to trusted documents."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return evaluate_quality(docs, fit_log_ratios(docs, corpus.trusted_ids)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(Corpus(spark, data_dir).documents)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from every document, keeping the first occurrence."""
    return remove_repeats(Corpus(spark, data_dir).documents.select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the matching items."""
    corpus = Corpus(spark, data_dir)
    checked = find_contamination(
        corpus.documents.select("doc_id", "text"),
        split_benchmark_items(corpus.benchmark),
    )
    return checked.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    return extract_main_text(pages, learn_templates(pages)).drop("html")


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license that applies to each file in a collection of repositories."""
    return scan_licenses(Corpus(spark, data_dir).files)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, slot_maps: str | None = None
) -> DataFrame:
    """Assign every document to a shard, balancing the shards by size in bytes.

    ``slot`` is the document's position in its shard. ``slot_maps`` is the directory of versioned
    slot maps; reuse it to rebalance the existing assignment instead of starting from scratch.
    """
    docs = with_size_and_hash(Corpus(spark, data_dir).documents).withColumn(
        "text_crc32", crc32("text")
    )
    records = materialize(docs.select("doc_id", "size", "text_hash", "text_crc32"))
    store = SlotMapStore(spark, slot_maps or str(allocate_folder(spark, "slot-maps")))
    slot_map = balance_shards(records, store, shards)
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify they decode to the original text."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return encode(docs, load_vocabulary(model_file), verify=True).drop("text")
