"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from hirescope.llm import similarity_join
from hirescope.llm.chosen_path import JoinSettings
from hirescope.llm.similarity_join import assign_similarity_classes
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    id_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def reference_similarity_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return Counter(
        (
            doc_id,
            min((rows[member][0] for member in clusters[n]), key=id_order),
            link_counts[n],
        )
        for n, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = split_words(text), Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows():
    words = [f"w{n}" for n in range(900)]
    texts = [
        *(
            apply_random_edits(generate_text(n // 3, 150), n, n % 3 * (n // 3 % 4))
            for n in range(60)
        ),
        *(apply_random_edits(generate_text(100, 200), n, 1 + n % 3) for n in range(90)),
        *(
            generate_text(101, 60) + " " + generate_text(200 + n, 40 + n)
            for n in range(80)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 400, 8)),
        # Pairs with Jaccard similarity exactly at and just below the 0.8 threshold.
        *(" ".join(words[600:end]) for end in (644, 654)),
        *(" ".join(words[700:end]) for end in (783, 803)),
        *("Two words", "two  WORDS", "two words more"),
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9100, apply_random_edits(generate_text(9004, 30_000), 0, 200)),
    ]


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(bucket_sets=8, bucket_shingles=20_000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    rows = make_near_duplicate_rows()
    actual = collect_row_counts(
        assign_similarity_classes(make_documents_df(spark, rows), settings)
    )
    assert actual == reference_similarity_clusters(rows)
    expected_subset = {
        (281, 280, 1),
        (283, 283, 0),
        (285, 284, 1),
        (286, 286, 0),
        (9100, 9004, 1),
    }
    assert expected_subset <= set(actual)


def test_links_close_variants_without_pairwise_comparison(spark, monkeypatch):
    close_variants = [f"{generate_text(1, 200)} visitor {n}" for n in range(600)]
    distant_variants = [
        apply_random_edits(generate_text(1, 200), n, 3 + n % 3) for n in range(6)
    ]
    rows = list(enumerate([*close_variants, *close_variants[:5], *distant_variants]))
    original_screen = similarity_join._screen
    tile_counts_per_call = []

    def screen_spy(tiles_df, settings):
        tile_counts_per_call.append(
            collect_row_counts(tiles_df, "node.doc_id", "bucket")
        )
        return original_screen(tiles_df, settings)

    monkeypatch.setattr(similarity_join, "_screen", screen_spy)
    actual = collect_row_counts(
        assign_similarity_classes(
            make_documents_df(spark, rows), JoinSettings(bucket_sets=8)
        )
    )
    assert actual == reference_similarity_clusters(rows)
    # An all-pairs comparison would replicate each variant to 75 tiles per bucket.
    assert {
        n_tiles
        for (doc_id, _), n_tiles in tile_counts_per_call[0].items()
        if doc_id < len(close_variants)
    } == {1}


def test_meets_target_recall_at_similarity_threshold(spark):
    def make_text(pair_id, length):
        return " ".join(f"p{pair_id}w{n}" for n in range(length))

    rows = [(n, make_text(n // 2, 44 + 10 * (n % 2))) for n in range(2000)]
    result_df = assign_similarity_classes(
        make_documents_df(spark, rows), JoinSettings(recall=0.9)
    )
    assert 0.9 <= result_df.filter("n_links = 1").count() / len(rows)


def test_deeper_paths_and_higher_recall_require_more_runs():
    defaults = JoinSettings()
    assert defaults.recall_after(1, 1) == pytest.approx(0.8, abs=1e-4)
    assert defaults.runs_for(1) < defaults.runs_for(6) < defaults.runs_for(20)
    assert JoinSettings(recall=0.9).runs_for(6) < defaults.runs_for(6)
    assert JoinSettings(threshold=1).runs_for(6) == 1


def test_handles_empty_input(spark):
    assert assign_similarity_classes(make_documents_df(spark, [])).isEmpty()
