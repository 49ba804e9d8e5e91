import os
import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitesunset.llm import queries, token_groups
from sitesunset.llm.perfect_hash import PerfectHash
from sitesunset.llm.token_alignment import count_links
from sitesunset.llm.token_groups import WordCache
from sitesunset.llm.vocabularies import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag

FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff\ufffd",
    *"the ing 's 'll Über слово 法国 の 😀 é ﬁ ¿ — 1234 ... -".split(),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


def generate_noisy_text(seed):
    """Generate deliberately corrupted synthetic text with runs of mixed whitespace characters."""
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25)))


ROWS = [
    *(
        (n, generate_noisy_text(n) if n % 2 else generate_text(n, 20))
        for n in range(400)
    ),
    (400, "the mark ▁ comes back as a space"),
    (401, " " * 300 + "=" * 5_000),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def tokenizers():
    return queries.load_standard_tokenizers()


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )


@cache
def plain_groups(text):
    """Compute the reference token groups by encoding the full text at once.

    Tokenizer A uses one character per byte, so its token lengths are byte lengths.
    """
    if not text:
        return []
    a, b = libraries()
    encoded = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, b.id_to_piece(b_ids))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_ends = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
    b_ends = dict(zip(accumulate(map(len, pieces)), b_ids))
    groups = [([], [])]
    for end in sorted({*a_ends, *b_ends}):
        for ids, ends in zip(groups[-1], (a_ends, b_ends)):
            ids.extend([ends[end]] if end in ends else [])
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def plain_listing(text):
    id_strings = (
        (",".join(map(str, ids)) for ids in group) for group in plain_groups(text)
    )
    return ";".join(map("|".join, id_strings))


@cache
def plain_links(text):
    links = Counter()
    for a_ids, b_ids in plain_groups(text):
        for a_id, a_count in Counter(a_ids).items():
            links.update(
                {
                    (a_id, b_id): a_count * count
                    for b_id, count in Counter(b_ids).items()
                }
            )
    return links


def reference_counts(rows):
    counts = Counter(pair for _, text in rows for pair in plain_links(text))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return counts, {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }


def reference_alignment(rows, corpus_rows):
    counts, best_pairs = reference_counts(corpus_rows)
    for doc_id, text in rows:
        groups, links = plain_groups(text), plain_links(text)
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(links[pair] for pair in links.keys() & best_pairs),
            sum(n_links * counts[pair] for pair, n_links in links.items()),
            plain_listing(text),
        )


@pytest.fixture(scope="module")
def counted(spark, tokenizers):
    """Count links over nine partitions with a fan-in of two to force a multi-level merge tree."""
    return count_links(documents(spark, ROWS).repartition(9), tokenizers, fan_in=2)


def test_counts_document_frequency_and_marks_all_ties_as_best(counted):
    counts, best_pairs = reference_counts(ROWS)
    assert bag(counted.pairs()) == bag(
        (*pair, n, pair in best_pairs) for pair, n in counts.items()
    )
    assert len(best_pairs) > len({a_id for a_id, _ in best_pairs})


@pytest.mark.parametrize("max_resident_pairs", [2**22, 200, 0])
def test_alignment_matches_full_text_reference(spark, counted, max_resident_pairs):
    rows = [*ROWS, (500, "Words which the counted corpus lacks")]
    aligned = counted.align(
        documents(spark, rows), max_resident_pairs=max_resident_pairs
    )
    assert bag(aligned) == bag(reference_alignment(rows, ROWS))


def test_null_empty_and_non_round_trip_texts_have_no_tokens(spark, counted):
    aligned = counted.align(documents(spark, [(1, None), (2, ""), (3, "a ▁ b")]))
    assert bag(aligned.drop("doc_id")) == bag([(0, 0, 0, 0, 0, 0, "")] * 3)


def test_empty_input_produces_no_pairs(spark, tokenizers):
    empty_counts = count_links(documents(spark, []), tokenizers)
    assert (
        empty_counts.pairs().count()
        == empty_counts.align(documents(spark, [])).count()
        == 0
    )
    assert bag(empty_counts.align(documents(spark, ROWS[:2]))) == bag(
        reference_alignment(ROWS[:2], [])
    )


def test_word_alignment_matches_full_text_with_small_cache(tokenizers, monkeypatch):
    monkeypatch.setattr(token_groups, "CACHE_BYTES", 300_000)
    cache = WordCache(
        tokenizers.a, tokenizers.b, lambda words: {"groups": words.listing()}
    )
    for batch_start in range(0, 8_000, 500):
        texts = [
            generate_noisy_text(seed) for seed in range(batch_start, batch_start + 500)
        ]
        words, n_words = cache.look_up(
            [*(text.encode() for text in texts), b"broken \xff byte"]
        )
        listings = iter(words["groups"].to_pylist())
        joined = [";".join(next(listings) for _ in range(n)) for n in n_words]
        assert joined == [*map(plain_listing, texts), ""]


def test_token_links_query_matches_reference_with_hashed_groups(spark, data_dir):
    docs = pd.read_parquet(data_dir / "sf0.001" / "documents.parquet")
    rows = list(zip(docs.doc_id, docs.text))
    expected = [
        (*totals, groups and sha256(groups.encode()).hexdigest())
        for *totals, groups in reference_alignment(rows, rows)
    ]
    assert bag(queries.token_links(spark, str(data_dir / "sf0.001"))) == bag(expected)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = 2 * np.random.default_rng(0).choice(2**40, n_keys, replace=False)
    index = PerfectHash.build(np.tile(keys, 2))

    assert sorted(index.slots(keys)) == list(range(n_keys))
    assert (index.slots(np.arange(1, 9_999, 2)) == -1).all()
    assert 64 * len(index.words) <= 4 * n_keys + 256


def test_vocabulary_rejects_multi_word_tokens():
    with pytest.raises(ValueError, match="spans two words"):
        Vocabulary([b" of", b" of the"], load=list)
