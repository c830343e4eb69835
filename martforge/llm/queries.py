"""Corpus jobs that read the ``documents``, ``labels`` and ``pages`` tables from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from martforge.llm import settings
from martforge.llm.corpus import document_id, or_empty, read_table, word_count
from martforge.llm.exact_dedup import find_duplicate_groups
from martforge.llm.language_id import (
    LanguageIdentifier,
    extract_document_signals,
    extract_page_signals,
)
from martforge.llm.line_dedup import remove_repeated_chunks
from martforge.llm.packing import pack_documents, with_checksums
from martforge.llm.quality_classifier import QualityClassifier
from martforge.llm.quality_rules import QualityRules
from martforge.llm.token_store import TokenStore
from martforge.llm.trigrams import TrigramModel
from martforge.llm.url_filter import RULE_SCHEMA, apply_url_rules
from martforge.session import create_literal_df
from martforge.sources.scratch import materialize, scratch_folder


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_literal_df(spark, settings.URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    vocabulary = settings.load_packing_vocabulary(spark, tokenizer_dir)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, settings.SEQUENCE_LENGTH
    )
    return with_checksums(chunks, vocabulary).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a third of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores = QualityClassifier.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    size = word_count(or_empty("text")).alias("size")
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select(document_id(), col("source").cast("string"), size)
    )
    return settings.SOURCE_MIX.copies(doc_sizes, col("size")).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "doc.source",
        "rate",
        "copies",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on the documents.

    ``kind`` gives the row type, and therefore whether ``doc_id`` or ``page_id`` is populated.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    format_key = (
        "named_struct('doc_id', bigint({}), 'page_id', bigint({}), 'kind', '{}')".format
    )
    signals = extract_document_signals(
        docs, expr(format_key("doc_id", "NULL", "document"))
    ).unionByName(
        extract_page_signals(pages, expr(format_key("NULL", "page_id", "page")))
    )
    predictions = LanguageIdentifier(TrigramModel.learn(docs)).identify(signals)
    return predictions.select(
        "key.*", "language", "confidence", col("accepted").alias("kept")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any chunks of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return settings.NEAR_DEDUP_SIMHASH.groups(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict, calibrating thresholds on per-language labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityRules().judge(docs, labels)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read each one back through the store's index."""
    vocabulary = settings.load_store_vocabulary(spark, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(docs, vocabulary, location or scratch_folder(spark))
    stored_docs = TokenStore.open(store.location).fetch(store.keys(spark))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
