"""Jobs that run each corpus operator on a folder's ``documents``, ``pages`` or ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    packing,
    periodic,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    warc,
)
from shelfcast.llm.manifest import Manifest
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.personal_examples import generate_synthetic_examples
from shelfcast.llm.spans import span_report_columns
from shelfcast.llm.tables import read_table
from shelfcast.runtime import checkpoint, ensure_parallelism, output_folder

HELD_OUT_FOLD, N_FOLDS = 2, 4


def _read_documents(spark: SparkSession, folder: str, *others: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text", *others)
    )


def pattern_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = packing.chunk_documents(_read_documents(spark, folder))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def temperature_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized sampling schedule with a near-uniform source mix and up to 4 epochs."""
    schedule = mixing.build_mix_schedule(read_table(spark, folder, "documents"))
    return schedule.select("doc_id", "source", *mixing.MIX_COLUMNS)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Report each token length's document count, quantile and the data retained at that limit."""
    return token_counts.length_profile(
        token_counts.length_histogram(_read_documents(spark, folder))
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, pass/fail flags, failed rules and quality ratios."""
    return quality.assess_quality(_read_documents(spark, folder, "lang")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ),
        *quality.RATIOS,
    )


def warc_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new folder ``output``, and list the records read back."""
    output = output_folder(spark, output, "warc_archive")
    warc.write_archives(read_table(spark, folder, "pages"), output)
    records = warc.read_archives(spark, output).select(
        *("page_id", "record_type", "record_id", "refers_to_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    return warc.with_originals(
        checkpoint(records), ["page_id", "payload_bytes"]
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose 3-word shingle sets are at least 85% similar."""
    minhash = MinHash(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, folder), minhash
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the counts and spans of the secrets in each document."""
    scanned_docs = secret_scan.find_secrets(_read_documents(spark, folder))
    return scanned_docs.select(
        "doc_id", *span_report_columns(F.col("secrets"), secret_scan.BASE_KINDS)
    )


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's fingerprint and Merkle tree for comparison with later versions."""
    trees = fingerprints.with_fingerprints(read_table(spark, folder, "documents"))
    return trees.select("doc_id", "fingerprint", "tree")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD
    model = language.fit_language_model(
        read_table(spark, folder, "documents").where(~held_out)
    )
    return language.identify_languages(_read_documents(spark, folder), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the counts and spans of the personal data in each document."""
    docs = read_table(spark, folder, "documents")
    model = personal_data.fit_personal_data_model(generate_synthetic_examples(docs))
    scanned_docs = personal_data.find_personal_data(docs, model)
    return scanned_docs.select(
        "doc_id", *span_report_columns(F.col("personal_data"), personal_data.BASE_KINDS)
    )


def dataset_manifest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Save the documents' manifest to the new folder ``output``, and return each row's witness.

    If ``earlier`` points to a saved manifest's folder, the documents are appended to its rows.
    """
    docs = read_table(spark, folder, "documents")
    manifest = (
        Manifest.load(spark, earlier).append(docs) if earlier else Manifest.build(docs)
    )
    manifest.save(output_folder(spark, output, "dataset_manifest"))
    return manifest.witnesses()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        _read_documents(spark, folder), benchmark
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's runs of four or more repetitions, and its text with them removed."""
    return periodic.find_runs(_read_documents(spark, folder)).drop("text")
