import random

import numpy as np
import pandas as pd
import pytest

from sitesunset.llm.batches import tokenize_alphanumeric
from sitesunset.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
    max_weight_common_subsequence,
)
from sitesunset.llm.passages import compute_idf, fit_latent_vectors
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    generate_text,
    perturb_text,
)
from tests.support import bag, make_df, get_physical_plan, settings

BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 15 + n % 60)) for n in range(300)]


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string, answer string", rows)


def embed_in_text(passage, seed):
    return f"{generate_text(seed, seed % 97)} {passage} {generate_text(-seed - 0.5, seed % 89)}"


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(block_bytes=25_000, blocks_per_scan=2, sample_rows=50),
    ],
)
def test_finds_all_verbatim_leaks_without_false_positives(spark, search):
    leaked_rows = [
        (n, embed_in_text(text.upper().replace(" ", ", "), n))
        for n, text in BENCHMARK_ITEMS
    ]
    clean_rows = [(n, generate_text(n, 300)) for n in range(1_000, 1_300)]
    trailing_leak_row = (
        2_000,
        f"{generate_text('long', 40_000)} {BENCHMARK_ITEMS[0][1]}",
    )
    docs = documents(
        spark, [*leaked_rows, *clean_rows, trailing_leak_row, *EDGE_CASE_ROWS]
    )

    leaks_df = find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS), search).select(
        "doc_id", "item_id"
    )

    assert bag(leaks_df) == bag([*((n, n) for n, _ in BENCHMARK_ITEMS), (2_000, 0)])


def test_index_has_high_paraphrase_recall_against_exhaustive_search(spark):
    rows = [
        (n, embed_in_text(perturb_text(text, text.count(" ") // 5, n), n))
        for n, text in BENCHMARK_ITEMS[:70]
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, BENCHMARK_ITEMS[:200])

    indexed, exhaustive = (
        set(bag(find_leaks(docs, items, config).select("doc_id", "item_id")))
        for config in (LeakSearchConfig(), LeakSearchConfig(min_cosine=-2))
    )

    assert len(exhaustive) >= 66 and all(
        doc_id == item_id for doc_id, item_id in exhaustive
    )
    assert indexed <= exhaustive and len(indexed) >= 0.95 * len(exhaustive)


def test_finds_short_items_and_excerpts_in_full_block(spark):
    short_items = [(n, generate_text(f"short {n}", 8 + n % 5)) for n in range(150)]
    long_items = [(n, generate_text(f"long {n}", 45)) for n in range(150, 1_900)]
    excerpts = [
        (n, " ".join(text.split()[n % 30 :][:13])) for n, text in long_items[:150]
    ]
    docs = documents(
        spark, [(n, embed_in_text(text, n)) for n, text in short_items + excerpts]
    )

    leaks_df = find_leaks(docs, benchmark(spark, short_items + long_items)).where(
        "doc_id = item_id"
    )

    assert leaks_df.count() == 300


def reference_ordered_overlap(item_words, doc_words, weights):
    """Return the fraction of the item's weight that appears in the document in the same order.

    Computes the maximum-weight common subsequence with exhaustive dynamic programming.
    """
    dp_row = [0.0] * (len(doc_words) + 1)
    for word in item_words:
        prev_row = dp_row.copy()
        for i, doc_word in enumerate(doc_words):
            dp_row[i + 1] = max(
                dp_row[i],
                prev_row[i + 1],
                prev_row[i] + weights[word] * (word == doc_word),
            )
    return dp_row[-1] / sum(weights[word] for word in item_words)


def test_latent_retrieval_finds_paraphrases_in_large_benchmark(spark):
    items = [(n, generate_text(f"item {n}", 8 + n % 50)) for n in range(2_000)]
    paraphrases = {
        n: perturb_text(text, 2 + text.count(" ") // 5, n) for n, text in items[:400]
    }
    docs = documents(
        spark, [(n, embed_in_text(text, n)) for n, text in paraphrases.items()]
    )
    vocabulary = pd.Index(tokenize_alphanumeric([" ".join(VOCABULARY).encode()]).hashes)
    weights = dict(zip(VOCABULARY, compute_idf(docs, vocabulary)))
    overlaps = (
        reference_ordered_overlap(items[n][1].split(), paraphrases[n].split(), weights)
        for n in paraphrases
    )
    expected = {
        (n, n)
        for n, overlap in enumerate(overlaps)
        if overlap >= LeakSearchConfig().min_in_order
    }

    retrieved, exact_only = (
        expected
        & set(
            bag(
                find_leaks(docs, benchmark(spark, items), config).select(
                    "doc_id", "item_id"
                )
            )
        )
        for config in (LeakSearchConfig(), LeakSearchConfig(min_cosine=2))
    )

    assert len(expected) > 300
    assert len(retrieved) >= 0.95 * len(expected) and len(exact_only) < 0.3 * len(
        expected
    )


def test_finds_verbatim_leaks_without_retrieval_including_cjk_text(spark):
    items = [
        (1, "法国的首都是哪个城市"),
        (2, "wuwuwu zazaza"),
        (3, BENCHMARK_ITEMS[20][1]),
    ]
    texts = [
        f"老师问{items[0][1]}呢？",
        embed_in_text(items[1][1], 50),
        items[2][1],
        "法国很大",
    ]
    docs = documents(spark, list(enumerate(texts, 1)))
    leaks_df = find_leaks(docs, benchmark(spark, items), LeakSearchConfig(min_cosine=2))
    assert bag(leaks_df.select("doc_id", "item_id")) == bag([(1, 1), (2, 2), (3, 3)])


def test_shuffled_question_is_a_leak_only_when_answer_is_present(spark):
    words = BENCHMARK_ITEMS[5][1].split()
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    docs = documents(
        spark, [(1, f"{shuffled}? Forty-two."), (2, shuffled), (3, "forty two")]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [(*BENCHMARK_ITEMS[5], "forty two")]))
    assert bag(leaks_df.select("doc_id", "has_answer")) == bag([(1, True)])


def test_finds_full_copy_and_excerpt_of_very_long_item(spark):
    item = generate_text("article", 8_000)
    excerpts = {1: item.split()[4_000:4_040], 2: item.split()[700:707], 3: item.split()}
    docs = documents(
        spark, [(n, f"start {' '.join(words)} end") for n, words in excerpts.items()]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [(1, item)])).select(
        "doc_id", "verbatim_words"
    )
    assert bag(leaks_df) == bag([(1, 40), (3, 8_000)])


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    edge_case_items = [
        (None, generate_text("twice")),
        (1, None),
        (2, "?"),
        *[(3, generate_text("no id"))] * 2,
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    items = benchmark(spark, edge_case_items)

    flagged_rows = flag_leaks(docs, items).collect()

    assert len(flagged_rows) == len(EDGE_CASE_ROWS)
    leaks = [(row.doc_id, row.item_id) for row in flagged_rows if row.contaminated]
    assert bag(leaks) == bag([(9007, None), (9007, None), (None, 3)])
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text("twice"), generate_text("no id"))
    ]
    assert bag(drop_leaks(docs, items)) == bag(documents(spark, clean_rows))


def test_clean_documents_bypass_join_when_broadcast_is_disabled(spark):
    clean_rows = [*((n, generate_text(n)) for n in range(100, 150)), *EDGE_CASE_ROWS]
    docs = documents(
        spark,
        [
            *clean_rows,
            *BENCHMARK_ITEMS[:20],
            BENCHMARK_ITEMS[0],
            (None, BENCHMARK_ITEMS[1][1]),
        ],
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_leaks(docs, benchmark(spark, BENCHMARK_ITEMS[:20]))
        assert "Union" in get_physical_plan(clean_df)
        assert bag(clean_df) == bag(documents(spark, clean_rows))


def test_handles_empty_inputs(spark):
    assert (
        flag_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:3])).count()
        == 0
    )
    assert (
        drop_leaks(documents(spark, BENCHMARK_ITEMS[:3]), benchmark(spark, [])).count()
        == 3
    )


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [generate_text(n, 20, "xyz"[n % 3]) for n in range(150)]
    words = tokenize_alphanumeric([text.encode() for text in texts])
    vocabulary = pd.Index(np.unique(words.hashes))
    counts = np.zeros((len(texts), len(vocabulary)))
    np.add.at(counts, (words.owners, vocabulary.get_indexer(words.hashes)), 1)
    docs = documents(spark, list(enumerate(texts))).selectExpr("text", "1D AS mass")

    weights = compute_idf(docs, vocabulary)
    basis = (
        fit_latent_vectors(docs, vocabulary, weights, rank=6)[:-1] / weights[:-1, None]
    )

    assert weights[:-1] == pytest.approx(np.log(152 / ((counts > 0).sum(axis=0) + 1)))
    tfidf = counts * weights[:-1]
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    exact_energy = (np.linalg.svd(tfidf, compute_uv=False)[:6] ** 2).sum()
    assert ((tfidf @ basis) ** 2).sum() >= 0.9 * exact_energy


def test_cosine_scores_are_independent_of_doc_ids(spark):
    leaked_texts = [
        embed_in_text(perturb_text(text, 3, n), n) for n, text in BENCHMARK_ITEMS[:30]
    ]
    texts = [*leaked_texts, *(generate_text(n, 40) for n in range(3_000))]

    def compute_cosines(first_id):
        docs = documents(spark, list(enumerate(texts, first_id)))
        leaks = find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS[:100])).collect()
        return {(row.doc_id - first_id, row.item_id): row.cosine for row in leaks}

    expected = compute_cosines(0)

    assert len(expected) >= 28
    assert compute_cosines(50_000) == pytest.approx(expected, abs=2e-4)


def test_each_passage_contributes_once_to_latent_basis(spark):
    rng = random.Random(0)
    doc_terms = [
        rng.choices(range(14), range(1, 15), k=n) for n in (0, 1, 16, 33, 70, 140_000)
    ]
    texts = [" ".join(VOCABULARY[term] for term in terms) for terms in doc_terms]
    vocabulary = pd.Index(
        tokenize_alphanumeric([" ".join(VOCABULARY[:12]).encode()]).hashes
    )
    weights = np.append(np.linspace(1, 2, 12), 0)
    docs = documents(spark, list(enumerate(texts))).selectExpr(
        "text", "doc_id + 1D AS mass"
    )

    basis = (
        fit_latent_vectors(docs, vocabulary, weights, rank=12)[:-1] / weights[:-1, None]
    )

    gram = np.zeros((12, 12))
    for doc_weight, terms in enumerate(doc_terms, 1):
        for start in range(0, max(len(terms) - 16, 1), 16):
            vector = [
                terms[start : start + 32].count(term) for term in range(12)
            ] * weights[:-1]
            gram += doc_weight * np.outer(vector, vector) / (vector @ vector or 1)
    assert abs(basis) == pytest.approx(abs(np.linalg.eigh(gram)[1][:, ::-1]), abs=2e-5)


def test_common_subsequence_maximizes_weight_rather_than_length():
    item = np.array([1, 2, 3, 4])
    text = np.array([4, 1, 9, 2, 3])
    assert max_weight_common_subsequence(item, np.ones(4), text) == 3
    assert max_weight_common_subsequence(item, np.array([1, 1, 1, 5]), text) == 5
