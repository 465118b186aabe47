import random
from itertools import combinations

import numpy as np
import pytest

from rowmill.llm.chosen_path import JoinOptions
from rowmill.llm.components import connected_components, spanning_stars
from rowmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from rowmill.plans.reuse import create_report_df
from tests.llm.support import create_corpus_df, passes_extras_through, generate_text
from tests.support.compare import assert_rows, assert_same_rows, collect_dicts


def brute_force_clusters(rows):
    """Return each row's ID, cluster ID and link count using all-pairs Jaccard similarity."""
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            if clusters[i] is not clusters[j]:
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_id, count)
        for row, cluster_id, count in zip(rows, cluster_ids, link_counts)
    ]


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}w{number}" for number in range(start, stop))


def perturb_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(rng.randint(1, 3)):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force(spark):
    frequent_text = generate_text(0, 120)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    texts = [
        *[frequent_text] * 100,
        *(perturb_text(frequent_text, seed) for seed in range(150)),
        *(f"{passage} {generate_text(seed, seed)}" for seed in range(3, 60)),
        *(f"{passage} {numbered_words(prefix, 0, 8)}" for prefix in range(10)),
        *(numbered_words("chain", start, start + 100) for start in range(0, 200, 8)),
        *[
            long_text,
            perturb_text(long_text, 0),
            long_text[: len(long_text) // 2],
            frequent_text.upper().replace(" ", "\n"),
        ],
        *[None, "", " ", "two words", "Two  words", "three more words"],
    ]
    rows = [
        *enumerate(texts),
        (None, frequent_text),
        (None, "nameless"),
        (3, frequent_text),
        (4, "other text"),
    ]
    clusters_df = find_near_duplicate_clusters(
        create_corpus_df(spark, rows), JoinOptions(bucket_size=8), block_size=40
    )
    assert_rows(clusters_df.drop("copy_of"), *brute_force_clusters(rows))


def test_pages_from_same_template_are_collapsed_before_comparison(spark):
    pages = map(f"{generate_text(0, 60)} page {{}}".format, range(20_000))
    # At this block size, an all-pairs comparison would require two million block pairs.
    clusters_df = find_near_duplicate_clusters(
        create_corpus_df(spark, enumerate(pages)), block_size=10
    )
    assert_rows(clusters_df.groupBy("class_id", "n_links").count(), (0, 19_999, 20_000))


def test_lightly_edited_copies_skip_pairwise_comparison(spark):
    text = generate_text(0, 400)
    copies = (perturb_text(text, seed) for seed in range(10_000))
    # Most copies cannot be collapsed as equivalent, so comparing all pairs at this block size
    # would require over a million block pairs.
    clusters_df = find_near_duplicate_clusters(
        create_corpus_df(spark, enumerate(copies)), block_size=4
    )
    assert_rows(clusters_df.groupBy("class_id", "n_links").count(), (0, 9_999, 10_000))


def test_link_counts_are_exact_at_every_distance_from_group_centre(spark):
    # Each text drops or adds words at either end. Many pairs are right at the similarity threshold.
    word_ranges = [
        (start, 94 + stop_offset)
        for start in range(-12, 13)
        for stop_offset in range(-12, 13, 3)
    ]
    rows = list(
        enumerate(
            numbered_words("a", *bounds) for bounds in word_ranges + word_ranges[::7]
        )
    )
    clusters_df = find_near_duplicate_clusters(
        create_corpus_df(spark, rows), block_size=30
    )
    assert_rows(clusters_df.drop("copy_of"), *brute_force_clusters(rows))


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    # Pairs of texts with 45 shingles each, of which they share 40 or 39.
    shifts = [5] * 400 + [6] * 100
    texts = [
        numbered_words(n, start, start + 49)
        for n, shift in enumerate(shifts)
        for start in (0, shift)
    ]
    cluster_rows = collect_dicts(
        find_near_duplicate_clusters(create_corpus_df(spark, enumerate(texts)))
    )
    matched_ids = [row["doc_id"] for row in cluster_rows if row["n_links"]]
    assert len(matched_ids) >= 0.995 * 800 and max(matched_ids) < 800


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 400)
    expected = [(1, text), (4, None), (6, "alone"), (6, "same id"), (None, "nameless")]
    duplicates = [
        (1, text),
        (2, perturb_text(text, 1)),
        (None, text),
        (5, ""),
        (None, "nameless"),
    ]
    actual = collect_dicts(
        drop_near_duplicates(create_corpus_df(spark, expected + duplicates))
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], expected)
    assert all(map(passes_extras_through, actual))


def test_higher_recall_or_deeper_recursion_requires_more_runs():
    assert (
        JoinOptions(recall=0.9).runs
        < JoinOptions().runs
        < JoinOptions(depths=(3, 12)).runs
    )
    assert JoinOptions(threshold=1).runs == 1
    with pytest.raises(ValueError):
        JoinOptions(recall=1)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1, 41), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(100, 1100)),
        (50, 50),
    ]
    roots = dict.fromkeys(range(2, 41), 1) | dict.fromkeys(
        [*range(101, 1100), 9999], 100
    )
    assert_rows(
        connected_components(create_report_df(spark, edges, "a long, b long")),
        *roots.items(),
    )
    assert dict(zip(*spanning_stars(*np.array(edges).T))) == roots | {
        1: 1,
        50: 50,
        100: 100,
    }
