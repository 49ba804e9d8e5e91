"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
from itertools import accumulate, product

from tests.support import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
VOCABULARY = "the of and to in is".split() + [
    "".join(s) for s in product(_SYLLABLES, repeat=3)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row label score kept rate copies shard slot copy spans path features a.b".split()


def generate_text(seed, n_words=80, suffix=""):
    """Generate Zipf-distributed text. Add a `suffix` to each word to simulate another language."""
    words = random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    return " ".join(word + suffix for word in words)


def perturb_text(text, n_changes, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Één 😀 wöörd"),
    (9005, generate_text("long", 30_000)),
    (9006, "x" * 100_000),
    (9007, generate_text("twice")),
    (9007, generate_text("twice")),
    (9008, generate_text("one id")),
    (9008, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
]


def documents(spark, rows):
    """Build a (doc_id, text) DataFrame with a null column for each of `CONFLICTING_COLUMNS`."""
    null_cols = (f"CAST(NULL AS string) AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *null_cols
    )
