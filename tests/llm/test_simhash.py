"""Tests for SimHash fingerprinting and clustering against a brute-force reference, using synthetic rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanloom.llm import hamming
from loanloom.llm.hamming import cluster_by_hamming_distance
from loanloom.llm.simhash import drop_near_duplicates, simhash_components
from loanloom.workspace import ScratchSpace
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(bool(words), len(words) - 3))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def reference_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component."""
    bits = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def flip_random_bits(rng, bits, count, positions=range(64)):
    return to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(positions, count)))


def assert_groups(spark, fingerprints, max_distance, **options):
    fingerprints = sorted(set(fingerprints))
    input_df = table(spark, [(bits,) for bits in fingerprints], "fingerprint long")
    actual = defaultdict(set)
    expected = defaultdict(set)
    for bits, group in cluster_by_hamming_distance(
        input_df, max_distance, **options
    ).collect():
        actual[group].add(bits)
    for bits, group in zip(
        fingerprints, reference_components(fingerprints, max_distance)
    ):
        expected[group].add(bits)
    assert sorted(actual.values(), key=min) == sorted(expected.values(), key=min)


@pytest.mark.parametrize(
    "max_distance, shard_bytes", [(4, 2), (4, 3), (4, 4), (2, 3), (7, 1)]
)
def test_clusters_match_brute_force_for_any_sharding(
    spark, monkeypatch, max_distance, shard_bytes
):
    index = hamming._ByteIndex(max_distance, shard_bytes)
    monkeypatch.setattr(hamming._ByteIndex, "sized_for", lambda *_: index)
    rng = random.Random(max_distance)
    bases = [to_signed_int64(rng.getrandbits(64)) for _ in range(900)]
    variants = [
        flip_random_bits(rng, bits, max_distance + (n % 3 == 0))
        for n, bits in enumerate(bases)
    ]
    assert_groups(spark, bases + variants, max_distance)


def test_skewed_shards_preserve_connected_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    fingerprints = [
        flip_random_bits(rng, 0, rng.randint(1, 12), range(32, 64)) for _ in range(400)
    ]
    assert_groups(spark, fingerprints, 4, part_size=16)


def test_merges_nearby_large_groups_without_tiling_distant_ones(spark, monkeypatch):
    tile_rows, original_tiles = [], hamming._tiles

    def tiles_spy(*args):
        tiled = original_tiles(*args)
        tile_rows.extend(tiled.select("fingerprint", "mass", "rival").collect())
        return tiled

    monkeypatch.setattr(hamming, "_tiles", tiles_spy)
    # Three large groups share their low bytes. Only the first two centres are within max_distance.
    centres = {0: range(32, 40), 0xF << 48: range(40, 48), 0xFFF << 52: range(32, 40)}
    large_groups = [
        {
            to_signed_int64(centre ^ 1 << a ^ 1 << b)
            for a in positions
            for b in positions
        }
        for centre, positions in centres.items()
    ]
    assert_groups(spark, set().union(*large_groups), 4, part_size=8)
    assert all(
        row.fingerprint not in large_groups[2] and row.mass != row.rival
        for row in tile_rows
    )


def test_close_fingerprints_from_different_groups_share_a_tile(spark):
    rng = random.Random(3)
    rows = {
        flip_random_bits(rng, centre, 3, range(16)): centre
        for centre in (0, 0xFF)
        for _ in range(60)
    }
    rows |= {
        bits: bits
        for bits in (flip_random_bits(rng, 0xF0, 5, range(16)) for _ in range(20))
    }
    groups = table(spark, rows.items(), "fingerprint long, group long")
    with ScratchSpace(spark) as scratch:
        entries = groups.join(
            hamming._find_large_groups(groups, 8, scratch), "group", "left"
        )
        tiled = hamming._tiles(
            scratch.table(entries.withColumn("shard", F.lit(0))), 4, 8, scratch
        )
        tiles = dict(
            tiled.groupBy("fingerprint").agg(F.collect_set(F.hash("tile"))).collect()
        )
    close_pairs = [
        (a, b)
        for a in rows
        for b in rows
        if rows[a] != rows[b] and (a ^ b).bit_count() <= 4
    ]
    assert {0, 0xFF} in ({rows[a], rows[b]} for a, b in close_pairs)
    assert all(set(tiles[a]) & set(tiles[b]) for a, b in close_pairs)


def test_document_components_match_brute_force(spark, sample_texts):
    long_text = generate_text(1, 30_000)
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        "a b c d e",
        "a b c d e",
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    labels = reference_components(fingerprints, 4)
    docs = documents(spark, enumerate(texts)).withColumn("fingerprint", F.lit("old"))
    expected = [
        (n, fingerprints[n], labels[n], labels.count(labels[n]))
        for n in range(len(texts))
    ]
    assert_rows_equal(simhash_components(docs), expected)
    assert labels[-3] == labels[-4] and fingerprints[len(sample_texts)] == 0


def test_dedup_keeps_one_row_per_group(spark, either_scale):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (7, c), (8, None), (9, "")]
    result = drop_near_duplicates(
        documents(spark, rows).withColumn("row", F.lit("mine"))
    )
    assert_rows_equal(
        result, [(3, a, "mine"), (None, b, "mine"), (7, c, "mine"), (8, None, "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
