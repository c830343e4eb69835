"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null, empty, very long and duplicate rows are handled
as documented by each stage's operator, and empty input produces empty output.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import settings
from martforge.llm.corpus import or_empty, read_table, word_count
from martforge.llm.language_id import LanguageIdentifier
from martforge.llm.line_dedup import without_repeated_chunks
from martforge.llm.packing import pack_documents, with_checksums
from martforge.llm.trigrams import TrigramModel
from martforge.session import create_session
from martforge.sources.scratch import materialize, staged


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages."""
    return LanguageIdentifier(TrigramModel.learn(docs)).keep_accepted(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left empty."""
    return without_repeated_chunks(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return settings.NEAR_DEDUP_SIMHASH.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to reach each source's target word count."""
    return settings.SOURCE_MIX.apply(docs, word_count(or_empty("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a training sequence."""
    vocabulary = settings.load_packing_vocabulary(spark)
    return with_checksums(
        pack_documents(docs, vocabulary, settings.SEQUENCE_LENGTH), vocabulary
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is written as Parquet to the shared scratch directory and deleted once
    the next stage completes, so losing an executor recomputes at most part of one stage.
    """
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)
