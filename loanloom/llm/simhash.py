"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_text_batches
from loanloom.llm.hamming import cluster_by_hamming_distance
from loanloom.llm.rows import DOCUMENT_KEY, with_document_key, doc_id_sort_key
from loanloom.llm.words import iter_shingle_hash_blocks
from loanloom.operators.joins import Lookup
from loanloom.workspace import ScratchSpace, scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``component_size`` per row.

    A fingerprint bit is set if it is set in over half of the text's shingle hashes. Documents are
    connected if the Hamming distance between their fingerprints is at most ``max_distance``. Each
    connected component is identified by its smallest id, which is null only if all its ids are.
    Null and blank texts have fingerprint zero. Extra columns are ignored. Texts are processed in
    blocks and never truncated.
    """
    fingerprints = _compute_fingerprints(with_document_key(docs), shingle_words)
    components = Lookup(_find_components(fingerprints, max_distance), ["fingerprint"])
    return components.attach(fingerprints).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash and
    then by the other columns. Only rows in components with multiple members are looked up.
    """
    keyed_df = with_document_key(docs)
    fingerprints = _compute_fingerprints(keyed_df, shingle_words)
    duplicate_components = _find_components(fingerprints, max_distance).where(
        F.col("component_size") > 1
    )
    members = (
        Lookup(duplicate_components, ["fingerprint"])
        .matching(fingerprints)
        .groupBy(
            *DOCUMENT_KEY,
            doc_id_sort_key().eqNullSafe(F.col("first")).alias("is_first")
        )
        .count()
    )
    duplicate_keys = scratch_table(
        members.where(~F.col("is_first") | (F.col("count") > 1))
    )
    keyed_df = keyed_df.drop("text")
    deduplicated_df = Lookup(
        duplicate_keys.select(DOCUMENT_KEY), DOCUMENT_KEY
    ).unmatched(keyed_df)
    tied_keys = duplicate_keys.where("is_first")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        tied_df = Lookup(tied_keys, DOCUMENT_KEY).matching(keyed_df)
        deduplicated_df = deduplicated_df.unionByName(
            tied_df.groupBy(DOCUMENT_KEY).agg(first_row)
        )
    return deduplicated_df.select("row.*")


def _compute_fingerprints(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_text_batches(
        keyed_df.sparkSession, partial(_compute_simhashes, shingle_words), "long"
    )
    return scratch_table(
        keyed_df.select(*DOCUMENT_KEY, fingerprint.alias("fingerprint"))
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        bit_counts = n_shingles = 0
        for hashes in iter_shingle_hash_blocks(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
            n_shingles = n_shingles + len(hashes)
        majority_bits[row] = bit_counts > n_shingles // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its component's ``first`` document and ``component_size``.

    Fingerprints are deduplicated before clustering, so any number of duplicates costs one row.
    """
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        fingerprint_aggs = F.min(doc_id_sort_key()).alias("senior"), F.count("*").alias(
            "copies"
        )
        distinct_df = scratch.table(
            fingerprints.groupBy("fingerprint").agg(*fingerprint_aggs)
        )
        members = cluster_by_hamming_distance(distinct_df, max_distance)
        component_aggs = F.min("senior").alias("first"), F.sum("copies").alias(
            "component_size"
        )
        components = (
            distinct_df.join(members, "fingerprint")
            .groupBy("group")
            .agg(*component_aggs)
        )
        return scratch_table(
            Lookup(scratch.table(components), ["group"]).attach(members).drop("group")
        )
