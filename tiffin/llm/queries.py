"""Jobs that run each operator on a data directory with production settings.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). The jobs return results for every row;
large operator outputs are replaced by their checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tiffin.llm import licenses, recipe
from tiffin.llm.embedding_dedup import find_near_duplicate_vectors
from tiffin.llm.language import train_language_model, with_language
from tiffin.llm.minhash import MinHashConfig, find_near_duplicates
from tiffin.llm.mixing import sample_mixture
from tiffin.llm.packing import tokenize_and_chunk, pack
from tiffin.llm.token_store import read_tokens, write_tokens
from tiffin.llm.tokenizing import resolve_tokenizer_path, with_token_counts
from tiffin.llm.top_k import quantize_embeddings, top_k
from tiffin.llm.toxicity import train_toxicity, with_toxicity
from tiffin.llm.warc import capture_key, read_captures, write_archive
from tiffin.sources.scratch import ScratchFolder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's position and checksum."""
    store_path = ScratchFolder(spark, "tokens").path
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up each page in the index and summarize the record at its byte range."""
    pages = read_table(spark, data_dir, "pages")
    archive_path = ScratchFolder(spark, "archive").path
    write_archive(pages, archive_path)
    requests = pages.select(capture_key(col("url"), col("page_id")).alias("prefix"))
    return read_captures(requests, archive_path).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name matches (the base matches), all detected licenses and best match score."""
    matches = col("licenses")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(licenses.NAME_TEMPLATES)
    )

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return licenses.with_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["score"])).alias("score"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and its connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
        recipe.EOS_TOKEN_ID,
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third are marked ``held_out`` and their labels are not used in training."""
    held_out = in_fold(3, 1)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (
        (col("toxicity") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), col("toxicity").alias("score"), predicted
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using the recipe's mixture weights, with a token budget equal to the corpus size."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    docs_with_counts = with_token_counts(
        docs, resolve_tokenizer_path(recipe.TOKENIZER_FILE)
    )
    doc_metadata = docs_with_counts.select(
        "doc_id",
        recipe.map_source_to_domain("source").alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )
    return sample_mixture(doc_metadata, recipe.MULTI_EPOCH_MIXTURE)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One quarter are marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(4, 2).alias("held_out")
    )
    predictions = with_language(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )
