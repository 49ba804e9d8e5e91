import random
from collections import Counter, defaultdict
from math import exp, log, log1p

import numpy as np
import pytest

from sitesunset.llm import toxicity
from sitesunset.llm.toxicity import (
    FORMS,
    WORDS,
    Bigrams,
    count_labelled_bigrams,
    fit_toxicity,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, make_df

# Synthetic insults. The last is toxic only as a bigram: both of its words are common.
INSULTS = ("grubnik", "snarfle", "blorgh", "babaka babale")


def text(seed, toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 60 + seed % 200).split()
    for _ in range(toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), INSULTS[seed // 7 % len(INSULTS)])
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def model(spark):
    base_labels = [(n, int(n % 7 == 0)) for n in range(1_400)]
    duplicate_ids = range(2_000, 2_100)
    rows = [(n, text(n, label)) for n, label in base_labels] + [
        (n, text(7, 1)) for n in duplicate_ids
    ]
    labels = [
        *base_labels,
        *((n, 1) for n in duplicate_ids),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


def test_classifies_held_out_texts(spark, model):
    rows = [(n, text(n, n % 2)) for n in range(5_000, 5_400)]
    scored = model.score(documents(spark, rows)).toPandas()
    flagged_rate = (scored.score >= 0.3).groupby(scored.doc_id % 2).mean()
    assert flagged_rate[0] <= 0.02 and flagged_rate[1] >= 0.95


def compute_log_ratios(spark, model, texts):
    scored = model.score(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    return [row.log_ratio for row in scored.collect()]


def reference_log_ratios(examples, texts):
    """Compute log ratios from both full language models, normalizing over the entire vocabulary."""

    def get_trigrams(text):
        history, word, _ = Bigrams.of([text.encode()])
        return list(zip([0, *history.tolist()], history.tolist(), word.tolist()))

    def compute_lifts(ordinary, toxic, fallback):
        log_odds = (
            toxic * log(50) - (ordinary + toxic) * log1p(49 * toxic_rate) + log(0.002)
        )
        posterior = 1 / (1 + exp(-log_odds)) if log_odds > 0 else 0
        lifts = np.array([ordinary / (1 - toxic_rate) + 1, toxic / toxic_rate + 1]) / (
            ordinary + toxic + 1
        )
        return posterior * lifts + (1 - posterior) * fallback

    def stem_lifts(stem):
        return compute_lifts(*(len(forms[label, stem]) for label in (0, 1)), 1)

    def word_lifts(word):
        ordinary, toxic = (len(histories[label, word]) for label in (0, 1))
        return compute_lifts(
            ordinary, toxic, 1 if ordinary else stem_lifts(word // FORMS)
        )

    def lower_order(word):
        return (
            max(type_counts[word] - 0.75, 0) / type_counts.total() + unseen_prob
        ) * word_lifts(word)

    def discounted(history, word):
        count = bigram_counts[history][word]
        lifts = compute_lifts(
            ordinary_counts[history, word],
            len(contexts[history, word]),
            word_lifts(word),
        )
        return (count > 1) * (count - 0.75) * lifts

    def bigram_log_ratio(history, word):
        backoff = (
            sum(0.75 if count > 1 else 1 for count in bigram_counts[history].values())
            or 1
        )
        normalizer = backoff * lower_total + sum(
            discounted(history, w) for w in bigram_counts[history]
        )
        ordinary, toxic = (
            discounted(history, word) + backoff * lower_order(word)
        ) / normalizer
        return log(toxic / ordinary)

    bigram_counts = defaultdict(Counter)
    ordinary_counts = Counter()
    histories, forms, contexts = (defaultdict(set) for _ in range(3))
    for example_text, label in examples:
        for context, history, word in get_trigrams(example_text):
            bigram_counts[history][word] += 1
            ordinary_counts[history, word] += 1 - label
            histories[label, word].add(history)
            forms[label, word // FORMS].add(word)
            contexts[history, word].update([context] * label)
    sizes = [
        sum(len(seen) for key, seen in histories.items() if key[0] == label)
        for label in (0, 1)
    ]
    type_counts = Counter(word for words in bigram_counts.values() for word in words)
    toxic_rate = sizes[1] / sum(sizes)
    unseen_prob = 0.75 * len(type_counts) / type_counts.total() / WORDS
    stems = Counter(word // FORMS for word in type_counts)
    lower_total = sum(map(lower_order, type_counts)) + unseen_prob * (
        WORDS - FORMS * len(stems)
    )
    lower_total += sum(
        unseen_prob * (FORMS - n_seen) * stem_lifts(stem)
        for stem, n_seen in stems.items()
    )
    return [
        sum(bigram_log_ratio(*trigram[1:]) for trigram in get_trigrams(t))
        / (len(get_trigrams(t)) + 50)
        for t in texts
    ]


# One insult has many word forms; the other two have one each. A non-toxic word shares the
# first insult's stem.
TOXIC_WORD_FORMS = [
    *(f"snarf{suffix}" for suffix in "a e i o u y le er ed ing".split()),
    "grubnik",
    "дурак",
]
TRAINING_EXAMPLES = [
    *(
        (
            f"{generate_text(n, 20)} {TOXIC_WORD_FORMS[n % 12]} {generate_text(-n, 9)} babaka babale",
            1,
        )
        for n in range(72)
    ),
    *(
        (generate_text(n, 60).replace("babaka babale", "snarfield"), 0)
        for n in range(100, 500)
    ),
    *[("the snarfield", 0), (text(3, 1), 1)] * 3,
]
PROBE_WORDS = "snarfish snarfield grubnik grubnest дурак душа духи дуэт книга".split()


@pytest.fixture(scope="module")
def taught(spark):
    texts, labels = zip(*TRAINING_EXAMPLES)
    docs = documents(spark, list(enumerate(texts)))
    return fit_toxicity(docs, make_labels_df(spark, list(enumerate(labels))))


def test_log_ratios_match_reference_implementation(spark, taught):
    texts = [
        *PROBE_WORDS,
        *(example for example, _ in TRAINING_EXAMPLES[66:78]),
        text(21, 1),
        "",
    ]
    expected = reference_log_ratios(TRAINING_EXAMPLES, texts)
    assert compute_log_ratios(spark, taught, texts) == pytest.approx(expected, abs=1e-8)


def test_unseen_word_backs_off_only_to_stem_with_many_toxic_forms(spark, taught):
    ratios = dict(zip(PROBE_WORDS, compute_log_ratios(spark, taught, PROBE_WORDS)))
    baseline = ratios["книга"]
    assert (
        min(ratios.pop(word) for word in ("snarfish", "grubnik", "дурак"))
        > baseline + 0.05
    )
    assert set(ratios.values()) == {baseline}


def test_detects_rare_toxic_phrase_and_word_in_large_corpus(spark):
    toxic_rows = [
        (n, f"{generate_text(n)} {INSULTS[3 * (n % 2)]} {generate_text(-n)}")
        for n in range(1, 21)
    ]
    clean_rows = [
        (n, generate_text(n, 200).replace(INSULTS[3], "")) for n in range(21, 400)
    ]
    # Add 16 million filler words so a term seen ten times has a frequency below one in a million.
    filler = spark.range(1_000, 1_400).selectExpr(
        "id AS doc_id", "repeat('x y ', 20000) AS text"
    )
    docs = (
        documents(spark, toxic_rows + clean_rows).select("doc_id", "text").union(filler)
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 21) AS label"))

    probes = ["babale babaka", "babaka babale", "grubnik"]
    baseline, phrase_ratio, word_ratio = compute_log_ratios(spark, model, probes)

    assert min(phrase_ratio, word_ratio) > baseline + 0.05


def test_join_fallback_matches_in_memory_marker_scores(spark, model, monkeypatch):
    docs = documents(
        spark, [(n, text(n, n % 7 == 0)) for n in range(400)] + EDGE_CASE_ROWS
    )
    in_memory_scores = bag(model.score(docs))
    monkeypatch.setattr(toxicity, "MAX_RESIDENT_MARKERS", 2)
    assert bag(model.score(docs)) == in_memory_scores


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    toxic_suffix_row = (1, f"{generate_text('calm', 20_000)} {'grubnik the ' * 400}")
    scored = model.score(
        documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row])
    ).collect()

    assert [row.doc_id for row in scored if row.score >= 0.3] == [1]
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.log_ratio for row in scored if row.doc_id in (9001, 9002, 9003)} == {0}


def test_bigrams_are_counted_within_each_text(spark):
    rows = [(False, "a b a b"), (True, "A, b!"), (True, "b"), (True, None)]
    counts = count_labelled_bigrams(
        spark.createDataFrame(rows, "toxic boolean, text string")
    )
    assert bag(counts.select("ordinary", "toxic")) == bag(
        [(1, 1), (2, 1), (1, 0), (0, 1)]
    )


def test_duplicates_do_not_inflate_distinct_context_count(spark):
    rows = [(True, f"w{n} rude phrase") for n in range(600)] * 20
    counts = count_labelled_bigrams(
        spark.createDataFrame(rows, "toxic boolean, text string")
    )
    assert counts.where("toxic = 12000").first().contexts == pytest.approx(600, abs=2)


def test_untrained_model_returns_constant_score(spark):
    untrained = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert set(
        bag(untrained.score(documents(spark, EDGE_CASE_ROWS)).select("score"))
    ) == {0.5}
    assert untrained.score(documents(spark, [])).count() == 0
