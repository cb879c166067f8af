"""Predefined corpus queries. Each takes `(spark, folder)` and applies one operator to a full table in that folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from jobtrail.llm import (
    decontamination,
    html_extraction,
    language_model,
    near_dedup,
    quality,
    sharding,
    substring_dedup,
    tokenizing,
    url_filter,
)
from jobtrail.llm.url_filter import ALLOW, BLOCK, Rule
from jobtrail.scratch import create_scratch_folder

SHARD_COUNT = 256

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _list_digest(array_column: str) -> Column:
    return sha2(array_join(col(array_column).cast("array<string>"), ","), 256)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality measures and failed rules per document. `base_failed` flags text that is too short or repetitive."""
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return quality.assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        *quality.COUNTS,
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
        *quality.RATIOS,
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = near_dedup.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100 or more bytes, and summarize the removed and retained bytes per document."""
    return substring_dedup.remove_repeats(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to balanced shards, and return each stored document's shard, slot and size."""
    table = sharding.ShardTable(sharding.make_shard_names(SHARD_COUNT))
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_docs = sharding.write_shards(
        read_table(spark, folder, "documents"), path, table
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_docs.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of every web page, dropping boilerplate such as menus, ads and comments."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_text(pages, html_extraction.fit_classifier(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that each document shares with benchmark items, and flag contaminated documents."""
    benchmark = decontamination.Benchmark(read_table(spark, folder, "benchmark"))
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every document through the tokenizer, and return digests of the token ids and decoded text."""
    encoded = tokenizing.encode(
        read_table(spark, folder, "documents"), tokenizing.PieceModel(), and_decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        _list_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a tree classifier trained on keyword-labeled hosts."""
    pages = read_table(spark, folder, "pages")
    classifier = url_filter.fit_classifier(url_filter.label_by_words(pages))
    return url_filter.classify_urls(pages, classifier, URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    train_filter = crc32(col("doc_id").cast("string")) % 5 != 1
    model = language_model.fit(read_table(spark, folder, "documents"), train_filter)
    return model.scores().select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
