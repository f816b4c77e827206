import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples
from vitrine.llm.queries import near_duplicate_groups
from vitrine.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(
    nodes: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    original_words = generate_text(1, 600).split()
    edited_rows = [
        (i, " ".join([*original_words[: i * 9], "edit", *original_words[i * 9 + 1 :]]))
        for i in range(60)
    ]
    rows = [
        *edited_rows,
        (70, generate_text(1, 600).upper()),
        (71, "two words"),
        (72, "a b c d"),
        *edge_case_rows(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), candidate in zip(rows, fingerprints)
            if candidate in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(
        near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows)).collect(),
        expected,
    )
    assert max(map(len, components.values())) > 10


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"),
    [(1, 8), (2, 1), (2, 8), (2, 1000), (3, 4), (4, 1000)],
)
def test_edges_respect_max_hamming_distance_and_preserve_connected_components(
    spark, max_distance, crowd_size
):
    rng = random.Random(max_distance)
    nodes = {rng.getrandbits(64) for _ in range(12)}
    for _ in range(250):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        nodes.add(rng.choice(sorted(nodes)) ^ flip_mask)
    nodes = {node - 2**63 for node in nodes}

    fingerprints = create_df(spark, "fingerprint bigint", [(node,) for node in nodes])
    edges = to_sorted_tuples(
        link_fingerprints(fingerprints, max_distance, crowd_size).distinct()
    )
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_pairs_within_distance(nodes, max_distance)
    )


def test_edge_count_is_linear_for_skewed_buckets(spark):
    edges = link_fingerprints(spark.range(2048).toDF("fingerprint"))
    assert edges.count() <= 65 * 2048


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1, 50), "en"),
        (3, generate_text(1, 50).upper(), "fr"),
        (3, generate_text(1, 50).upper(), "de"),
        (None, generate_text(1, 50), "en"),
        (3, generate_text(2, 50), None),
        (None, generate_text(3, 50), "en"),
        (None, generate_text(3, 50), "en"),
        (8, None, "en"),
        (9, "", "en"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "lang").collect(),
        [rows[2], rows[4], rows[5], rows[7]],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
