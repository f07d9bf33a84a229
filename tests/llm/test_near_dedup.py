"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from runsheet.llm import near_dedup, set_links
from runsheet.llm.near_dedup import Banding, drop_near_duplicates, group_near_duplicates
from runsheet.session import BROADCAST_ROWS_CONF
from tests.llm.corpus import documents, edge_case_documents, random_text, words_of
from tests.support import create_df, setting, collect_tuples


def groups_by_brute_force(texts: list[str], width: int) -> list[tuple]:
    shingles = {
        doc_id: {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for doc_id, words in enumerate(map(words_of, texts), 1)
    }
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["this", "that"])
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "block_members"), [(2, 30), (5, set_links.BLOCK_MEMBERS)]
)
def test_groups_match_brute_force_near_threshold(
    spark, monkeypatch, width, block_members
):
    monkeypatch.setattr(set_links, "BLOCK_MEMBERS", block_members)
    rng = random.Random(width)
    texts = [random_text(seed, 25 * width) for seed in range(3)]
    while len(texts) < 300:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 4), rng))
    rng.shuffle(texts)
    expected = groups_by_brute_force(texts, width)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    with setting(spark, BROADCAST_ROWS_CONF, 0):
        assert (
            collect_tuples(group_near_duplicates(documents(spark, *texts), width=width))
            == expected
        )


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    texts = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "É",
        "é",
        "Word",
        " word\n",
        "",
        "",
    ]
    groups_df = group_near_duplicates(documents(spark, *texts), width=2)
    assert [
        row[1:]
        for row in collect_tuples(groups_df, "doc_id", "n_shingles", "component_id")
    ] == list(zip([4, 5, 3, 4, 1, 1, 1, 1, 0, 0], [1, 1, 3, 4, 5, 6, 7, 7, 9, 10]))


def test_sets_in_same_bucket_share_a_pivot(spark):
    rng = random.Random(11)
    # Vary the cardinality so that half keys range from very common to rare.
    cardinalities = [2, 5, 20, 20, 40, 40, 300]
    half_keys = [
        [1000 * i + rng.randrange(n) for i, n in enumerate(cardinalities)]
        for _ in range(300)
    ]
    rows = [(set_id, 1, keys) for set_id, keys in enumerate(half_keys)]
    signatures_df = create_df(spark, "id long, size long, halves array<long>", rows)
    assert set(
        collect_tuples(near_dedup._shared_half_keys(signatures_df), "tight")
    ) == {(False,), (True,)}
    pivots = {set_id: {set_id} for set_id in range(300)}
    for pivot, member, _ in collect_tuples(near_dedup._candidate_groups(signatures_df)):
        pivots[member].add(pivot)
    for left, right in combinations(range(300), 2):
        if len(set(half_keys[left]) & set(half_keys[right])) > 1:
            assert pivots[left] & pivots[right]


def test_tiled_comparison_finds_all_cross_component_edges(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_MEMBERS", 7)
    # Sets n and n + 30 are similar, and the first ten already form one component. The hashes are
    # too small for the parity filter to prune any pairs.
    shingles = [
        [1, 2, *range(100 * (n % 30) + 3, 100 * (n % 30) + 10), 10_000 + n]
        for n in range(60)
    ]
    set_rows = [
        (n, 10, set_links.parity(np.array(hashes)), hashes)
        for n, hashes in enumerate(shingles)
    ]
    member_rows = [(0, n, 10, 0 if n < 10 else n) for n in range(60)]
    edges_df = set_links.find_cross_component_edges(
        create_df(spark, "pivot long, id long, size long, component long", member_rows),
        create_df(
            spark,
            "id long, size long, parity array<long>, shingles array<long>",
            set_rows,
        ),
        80,
    )
    assert set(collect_tuples(edges_df)) == {
        (0 if n < 10 else n, n + 30) for n in range(30)
    }


@pytest.mark.parametrize("size", [10, 1000, 100_000])
def test_parity_hamming_distance_is_bounded_by_symmetric_difference(size):
    hashes = np.random.default_rng(size).integers(-(2**62), 2**62, size + 5)
    differing_bits = set_links.parity(hashes[5:]) ^ set_links.parity(hashes[:-5])
    assert 6 <= np.bitwise_count(differing_bits.view(np.uint64)).sum() <= 10


def test_half_key_collision_rate_follows_jaccard_similarity():
    banding = Banding()
    hashes = np.random.default_rng(5).integers(-(2**62), 2**62, (4000, 100))
    left, right = (
        banding.half_keys(list(sets)) for sets in (hashes[:, :80], hashes[:, 20:])
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(
        banding.halves * 0.6**banding.rows, rel=0.03
    )
    assert (match_counts < 2).mean() == pytest.approx(
        banding.miss_probability(0.6), rel=0.2
    )
    assert banding.miss_probability(0.8) < 2e-6


def test_edge_case_documents(spark):
    docs = edge_case_documents(spark)
    assert collect_tuples(group_near_duplicates(docs)) == [
        (None, 26, None, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 59_996, 4, True),
        (5, 26, 5, True),
        *[(7, 26, 7, True)] * 3,
    ]
    deduplicated_rows = collect_tuples(drop_near_duplicates(docs), "doc_id", "kept")
    assert deduplicated_rows == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 3, 4, 5, 7, 7)
    ]
