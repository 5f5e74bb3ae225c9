import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from herdlake.llm import queries
from herdlake.llm.jaccard_join import (
    count_similar_documents,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from herdlake.llm.support.components import connected_components
from herdlake.session import report_frame
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    normalize_rows,
    generate_text,
)


def shingles(text, size):
    words = tuple(text.encode().lower().split())
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {()}


def find_similar_pairs(texts, size, threshold):
    shingle_sets = sorted(
        (doc_id, shingles(text, size))
        for doc_id, text in dict(normalize_rows(texts)).items()
    )
    return [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(threshold))
    ]


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_clusters(texts, size, threshold):
    labels = label_connected_components(find_similar_pairs(texts, size, threshold))
    return sorted(
        (doc_id, len(shingles(text, size)), labels.get(doc_id, doc_id))
        for doc_id, text in normalize_rows(texts)
    )


def make_adversarial_corpus():
    """Build a corpus of hard cases for the similarity join.

    Includes near-duplicates close to the threshold, exact duplicates, a chain of incremental
    edits, shared boilerplate, and short texts with high shingle overlap.
    """
    rng = random.Random(5)
    texts = [
        replace_random_words(generate_text(1, 120), n, rng.randint(0, 4))
        for n in range(90)
    ]
    texts += [generate_text(2, 60)] * 30
    texts += itertools.accumulate(
        range(100, 125),
        lambda text, n: replace_random_words(text, n, 1),
        initial=generate_text(3, 90),
    )
    texts += [
        f"{generate_text(4, 80)} {generate_text(n, rng.randint(1, 25))}"
        for n in range(200, 250)
    ]
    texts += [
        generate_text(n, rng.randint(1, 30), vocabulary=2) for n in range(300, 380)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 10), *EDGE_CASE_ROWS]


def test_sample_documents(spark, sample_dir, sample_texts):
    rows = queries.near_copy_classes(spark, sample_dir).collect()
    assert sorted(rows) == expected_clusters(sample_texts, 3, 0.9)


@pytest.mark.parametrize(
    ("size", "threshold", "tile"), [(5, 0.8, 2048), (3, 0.9, 4096), (2, 1, 10**6)]
)
def test_clusters_match_brute_force(documents, size, threshold, tile):
    texts = make_adversarial_corpus()
    clusters_df = cluster_near_duplicates(
        documents(texts), size, threshold, tile_shingles=tile
    )
    assert sorted(clusters_df.collect()) == expected_clusters(texts, size, threshold)


@pytest.mark.parametrize("orders", [1, 4])
def test_additional_orderings_preserve_all_similar_pairs(documents, orders):
    texts = list(dict(normalize_rows(make_adversarial_corpus())).items())
    expected = Counter(itertools.chain(*find_similar_pairs(texts, 3, 0.8)))
    counts_df = count_similar_documents(
        documents(texts), 3, 0.8, orders, tile_shingles=8192
    )
    assert dict(counts_df.collect()) == {
        doc_id: expected[doc_id] for doc_id, _ in texts
    }


def test_similarity_threshold_is_inclusive(documents):
    words = generate_text(1, 14).split()
    docs_df = documents(
        [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3]


def test_empty_table(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_contraction_finds_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(500, n) for n in range(400, 450)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(150)
    ]
    components_df = connected_components(
        report_frame(spark, edges, "a long, b long"), links_per_task=60
    )
    assert dict(components_df.collect()) == label_connected_components(edges)
