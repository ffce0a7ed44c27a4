"""Tests for the Jaccard join, signature tree and connected components against brute force."""

import itertools
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.components import connected_components
from stationcast.llm.jaccard import JaccardJoin
from stationcast.llm.signature_tree import find_similar_sets
from stationcast.operators import joins
from stationcast.sources.tables import create_typed_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)


def get_shingles(text, width=5):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold=Fraction(4, 5)):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def propagate_min_labels(labels, pairs):
    labels = list(labels)
    while unmerged_pairs := [(i, j) for i, j in pairs if labels[i] != labels[j]]:
        for i, j in unmerged_pairs:
            labels[i] = labels[j] = min(
                x for x in (labels[i], labels[j]) if x is not None
            )
    return labels


def reference_components(rows):
    ids = [doc_id for doc_id, _ in rows]
    sets = [get_shingles(text) for _, text in rows]
    return list(
        zip(ids, map(len, sets), propagate_min_labels(ids, find_similar_pairs(sets)))
    )


def find_tree_matches(sets, sides, threshold):
    tokens = np.array([token for s in sets for token in s], np.uint64)
    return find_similar_sets(
        tokens, np.array([len(s) for s in sets]), np.array(sides), threshold
    )


def make_near_duplicate_clusters():
    """Generate light and heavy edits, a similarity chain, exact duplicates and a shared passage."""
    rng = random.Random(5)
    base_words = prose(1, 130).split()
    long_doc = prose(2, 300).split()
    texts = []
    for num_edits in [1] * 25 + [2, 3, 4, 6] * 5:
        edit_indices = set(rng.sample(range(len(base_words)), num_edits))
        texts.append(
            " ".join(
                f"x{rng.random()}" if i in edit_indices else w
                for i, w in enumerate(base_words)
            )
        )
    texts += [" ".join(long_doc[i : i + 49]) for i in (0, 5, 10, 15, 21, 26)]
    texts += [" ".join(long_doc[200:end]) for end in (208, 209, 244, 254, 267)]
    texts += [prose(3, 30)] * 12 + [
        f"{prose(4, 60)} {prose(n, n)}" for n in range(1, 30, 2)
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None, max_examples=300)
def test_signature_tree_matches_brute_force_across_join_sides(members, threshold):
    sets, sides = zip(*members)
    left, right, overlap, _ = find_tree_matches(sets, sides, threshold)
    expected = [
        (i, j) for i, j in find_similar_pairs(sets, threshold) if sides[i] != sides[j]
    ]
    assert sorted(zip(left, right, overlap)) == [
        (i, j, len(sets[i] & sets[j])) for i, j in expected
    ]


def test_signature_tree_prunes_dissimilar_sets_early():
    sets = [{0, *range(n // 2 * 100 + n % 2, n // 2 * 100 + 50)} for n in range(1000)]
    matches = find_tree_matches(sets, range(1000), Fraction(4, 5))
    assert len(matches.left) == 500 and matches.tested < 3000


def test_connected_components_span_edge_blocks(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *itertools.pairwise(chain),
        *((40, n) for n in range(20, 40)),
        (3, 3),
        (20, 40),
    ]
    result_df = connected_components(
        create_typed_df(spark, edges, "a long, b long"), block_links=12
    )
    roots = propagate_min_labels(range(41), edges)
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    rows = [*make_edge_case_rows(), (None, prose(1, 41))]
    join = JaccardJoin(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(join.components().collect(), reference_components(rows))
    deduped_df = join.keep_one_of_each()
    duplicates = [(5, "ONE"), (50, prose(1, 40)), (None, prose(1, 41))]
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [row for row in rows if row not in duplicates],
    )
    assert_columns_preserved(deduped_df)


def test_finds_all_links_when_candidate_groups_are_split_into_blocks(spark):
    rows = sorted(make_near_duplicate_clusters())
    join = JaccardJoin(documents(spark, rows), block_shingles=2500, shard_shingles=2000)
    assert_same_rows(join.components().collect(), reference_components(rows))

    sets = [get_shingles(text) for _, text in rows]
    pairs = find_similar_pairs(sets)
    is_first_occurrence = [
        sets.index(shingles) == idx for idx, shingles in enumerate(sets)
    ]
    expected_links = [
        (rows[i][0], rows[j][0], len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in pairs
        if is_first_occurrence[i] and is_first_occurrence[j]
    ]
    assert 0.8 in {similarity for *_, similarity in expected_links}
    assert_same_rows(join.links().collect(), expected_links)
    counts = [
        (doc_id, sum(idx in pair for pair in pairs))
        for idx, (doc_id, _) in enumerate(rows)
    ]
    assert sorted(join.link_counts().select("doc_id", "n_links").collect()) == counts


def test_join_matches_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    components_df = JaccardJoin(
        documents(spark, make_near_duplicate_clusters())
    ).components()
    assert_same_rows(
        components_df.collect(), reference_components(make_near_duplicate_clusters())
    )


def test_document_digests_and_components_are_never_broadcast(spark, capsys):
    join = JaccardJoin(documents(spark, [(1, "one text"), (2, "One  text"), (3, None)]))
    join.components().explain()
    join.membership().explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(join.membership().collect()) == [(1, 1, 1), (2, 1, 1), (3, 0, None)]


def test_empty_input_has_no_components(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.keep_one_of_each().collect() == []
