"""Build packed training sequences from raw documents: ``python corpus_pipeline.py FOLDER OUTPUT``.

Every stage handles texts of any length without truncation and returns no rows for empty input.
Nulls are allowed in columns other than ``text``. Extra columns are preserved until the packing
stage, regardless of their names.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing, near_duplicates, packing, quality, secret_scan
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.tables import read_table, table_fingerprint
from shelfcast.plans.steps import Step, run_steps
from shelfcast.runtime import ensure_parallelism, output_folder
from shelfcast.session import build_session
from shelfcast.sources.stored import StoredTable

NEAR_COPY = MinHash(shingle_words=5, percent=80)
# The token budget equals the input size: large sources are downsampled and small ones upsampled.
MIX = mixing.MixTarget(budget=1.0)


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: quality.StopWords = quality.STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass the quality rules.

    Null and empty texts are dropped; duplicate rows are kept. The stop word rule is skipped for
    documents whose ``lang`` has no ``stop_words``.
    """
    return quality.filter_by_quality(docs, stop_words=stop_words)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return near_duplicates.drop_near_duplicates(ensure_parallelism(docs), NEAR_COPY)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``.

    All rows are kept, and null text stays null.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: mixing.MixTarget = MIX
) -> DataFrame:
    """Resample documents to the target mix. A single source or balanced sources are unchanged.

    Null is treated as a separate source, sources of equal size get equal budgets, and duplicate
    rows are sampled individually. Texts with no words do not count against the budget.
    """
    return mixing.mix(docs, target)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents, returning each chunk's token ids, checksum and position.

    A null or empty text becomes a single end token. Duplicate rows are all packed and numbered by
    ``epoch``, so ``doc_id``, ``epoch`` and ``piece`` form a composite key.
    """
    chunks = packing.chunk_documents(ensure_parallelism(docs))
    return packing.pack_chunks(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    mix: mixing.MixTarget = MIX,
    stop_words: quality.StopWords = quality.STOP_WORDS,
) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result to ``<output>/<stage>``.

    A rerun with the same ``output`` skips completed stages, up to the first one affected by
    changed documents or settings.
    """
    output = output_folder(spark, output, "corpus")
    settings = {
        "quality_rules": {"stop_words": stop_words},
        "source_mixing": {"target": mix},
    }
    steps, upstream = {}, []
    for name, stage in STAGES:
        inputs = [] if upstream else [read_table(spark, sf_dir, "documents")]
        build = partial(stage, spark, *inputs, sf_dir=sf_dir, **settings.get(name, {}))
        steps[name], upstream = Step(build, upstream, settings.get(name)), [name]
    run_steps(spark, steps, output, table_fingerprint(spark, sf_dir, "documents"))
    return StoredTable(spark, f"{output}/{name}").read()


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
