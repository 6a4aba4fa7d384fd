"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last return a subset of the input rows with every column unchanged, regardless of column names. Each
result is materialized as Parquet in shared storage, so losing an executor recomputes at most part of one stage.
Stages that train a model release its memory after broadcasting it, so memory use does not accumulate.

Null and empty texts pass the toxicity filter but are dropped by the language filter. A null language or source
is treated as a regular value. Duplicate rows are treated identically until source mixing, texts are never
truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tiffin.llm import recipe
from tiffin.llm.language import train_language_model, with_language
from tiffin.llm.minhash import without_near_duplicates
from tiffin.llm.mixing import sample_mixture
from tiffin.llm.packing import tokenize_and_chunk, pack
from tiffin.llm.queries import read_table
from tiffin.llm.tasks import release_memory
from tiffin.llm.tokenizing import resolve_tokenizer_path, with_token_counts
from tiffin.llm.toxicity import train_toxicity, with_toxicity
from tiffin.sources.scratch import materialize_with_cleanup


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and the required columns, nesting all non-text columns in a struct to avoid name collisions."""
    return docs.select(
        "text", *required_columns, struct(*docs.drop("text").columns).alias("aside")
    )


def _unpack_passthrough_columns(filtered_df: DataFrame, docs: DataFrame) -> DataFrame:
    return filtered_df.select("text", "aside.*").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    training_df = read_table(spark, sf_dir, "documents")
    labels_df = read_table(spark, sf_dir, "labels")
    scored_df = with_toxicity(
        _pack_passthrough_columns(docs), train_toxicity(training_df, labels_df)
    )
    release_memory()
    return _unpack_passthrough_columns(
        scored_df.filter(col("toxicity") < recipe.TOXICITY_THRESHOLD), docs
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language score, using a model trained on the input's own language labels."""
    scored_df = with_language(
        _pack_passthrough_columns(docs), train_language_model(docs)
    )
    release_memory()
    return _unpack_passthrough_columns(
        scored_df.filter(col("lang_score") >= recipe.MIN_LANGUAGE_SCORE), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with Jaccard similarity >= 0.8 on five-word shingles, keeping each group's smallest id."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents without replacement to match the target domain, language and source weights."""
    token_counts_df = with_token_counts(
        _pack_passthrough_columns(docs, "doc_id", "lang", "source"),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
    )
    return _unpack_passthrough_columns(
        sample_mixture(
            token_counts_df.withColumn("domain", recipe.map_source_to_domain("source")),
            recipe.SINGLE_EPOCH_MIXTURE,
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position, for ``packing.assemble_sequences``."""
    packed_df = pack(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(recipe.TOKENIZER_FILE), recipe.EOS_TOKEN_ID
        )
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("minhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
