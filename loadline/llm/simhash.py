"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, to_json, xxhash64

from loadline.llm.pigeonhole import hamming_links
from loadline.llm.rows import build_document_key, extract_doc_id
from loadline.llm.text import document_text
from loadline.operators.components import connected_components
from loadline.operators.skew import salted_join
from loadline.workspace import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``.
    Null and empty texts have fingerprint 0 and are clustered like any other. Rows with null ids are
    also clustered; ``component_id`` is null if every id in the cluster is null. Rows that share an
    id are each clustered by their own text. Long texts are never truncated, and empty input
    returns no rows.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", extract_doc_id(col("first")).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, preserving the input columns.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a content hash
    so that the result is deterministic.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter(col("key") == col("first")).select("key").distinct()
    )
    # Spark also applies the one-row-per-key limit before the shuffle, which reduces hot-key skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("content"))
    return (
        docs.select(struct("*").alias("row"), build_document_key().alias("key"))
        .withColumn("content", xxhash64(to_json(col("row").dropFields("text"))))
        .withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text: the bits set in over half its XXH64 shingle hashes.

    ASCII case is ignored. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(value.as_py(), shingle_words) for value in texts]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and its cluster's lowest key, ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )

    def build_clusters() -> DataFrame:
        simhash = fingerprint(document_text(), shingle_words).alias("fingerprint")
        hashed_docs = materialize(
            docs.select("doc_id", build_document_key().alias("key"), simhash)
        )
        # Deduplicate fingerprints so that each is processed once, regardless of its frequency.
        fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        edges = hamming_links(fingerprints.select("fingerprint"), max_distance)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        fingerprints = materialize(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        canonical_keys = materialize(
            fingerprints.groupBy("component").agg(F.min("first").alias("first"))
        )
        clusters = salted_join(
            fingerprints.drop("first"),
            canonical_keys,
            "component",
            spread_by="fingerprint",
        )
        numbered = hashed_docs.withColumn("place", col("_metadata.row_index"))
        return salted_join(numbered, clusters, "fingerprint", spread_by="place").drop(
            "place"
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)
