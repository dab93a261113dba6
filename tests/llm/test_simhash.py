import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit
from xxhash import xxh64

from postlytics.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    min_reachable_ids,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


@pytest.fixture(scope="module")
def rows():
    words = generate_text(7, 400).split()
    edited_rows = []
    for step in range(40):
        words[7 * step] = f"edit{step}"
        edited_rows.append((540 - step, " ".join(words)))
    return (
        make_edge_case_rows(10_000)
        + edited_rows
        + [(600 + i, generate_text(8, 100).replace("k", "K", i)) for i in range(30)]
    )


def test_groups_match_brute_force(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        min_reachable_ids(ids, within_hamming_distance(fingerprints, 3)),
    )
    assert_rows(
        near_duplicate_groups(
            make_documents_df(spark, rows, clashing="node fingerprint key_id")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    groups = min_reachable_ids(
        list(range(len(rows))),
        within_hamming_distance([reference_simhash(text) for _, text in rows], 3),
    )
    members = [
        [rows[i][0] for i in range(len(rows)) if groups[i] == group]
        for group in set(groups)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, clashing="rank row")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "rank", "row"]
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(min(set(ids) - {None}, default=None),) for ids in members],
    )


@pytest.mark.parametrize("distance", [1, 3, 7])
def test_splitting_oversized_buckets_preserves_connected_components(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(80):
            fingerprints.add(
                value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(0, 64, 3), rng.randint(0, distance + 2))
                )
            )
    fingerprints = sorted(fingerprints)
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    links = hamming_links(
        spark.range(1).select(explode(lit(nodes)).alias("node")), distance, part_rows=8
    )
    adjacency = np.zeros((len(nodes),) * 2, bool)
    indices = list(range(len(nodes)))
    for node, root in links.collect():
        adjacency[nodes.index(node), nodes.index(root)] = True
    assert min_reachable_ids(indices, adjacency | adjacency.T) == min_reachable_ids(
        indices, within_hamming_distance(fingerprints, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
