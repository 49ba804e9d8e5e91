import random
import re
from collections import Counter

import pytest

from sitesunset.llm.chat import build_conversations, link_replies
from tests.llm.support import generate_text
from tests.support import bag, make_df, get_physical_plan, count_operator_rows

# All messages in this file are synthetic.
THREAD = [
    (1, 0, "user", "Why does the build fail\non Mondays? It is odd."),
    (1, 1, "user", "Is the shop open?"),
    (
        1,
        2,
        "tool",
        "Kim wrote:\r\n> WHY does the\r\n> build fail on Mondays?\r\n\r\nThe cache.",
    ),
    (
        1,
        3,
        "user",
        "> Kim wrote:\n> > It is odd.\n> The cache.\nWhich one?\n>> Is the shop open?",
    ),
    (1, 4, "assistant", "Ask again.\n\n> Lost words here.\n>> It is odd.\n\nOr wait."),
    (1, 5, "user", "> Nobody said this.\nWho wrote:"),
]


def messages(spark, rows):
    df = make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return df.selectExpr(
        "*", "1 AS message", "2 AS level", "3 AS parent", "4 AS position"
    )


@pytest.mark.parametrize("long_thread", [1_000, 2])
def test_links_replies_to_quoted_messages(spark, monkeypatch, long_thread):
    monkeypatch.setattr("sitesunset.llm.chat.LONG_THREAD", long_thread)
    linked = link_replies(
        messages(spark, [*THREAD, (2, 9, "user", "> The cache.\nElsewhere.")])
    )
    columns = ("turn", "parent_turn", "quote_level", "first_turn", "position", "text")
    assert bag(linked.select(*columns)) == bag(
        [
            (0, None, None, 0, 0, THREAD[0][3]),
            (1, 0, None, 1, 0, "Is the shop open?"),
            (2, 0, 1, 0, 1, "The cache."),
            (3, 2, 1, 0, 2, "Which one?"),
            (4, 0, 2, 4, 0, "Ask again.\n\nOr wait."),
            (5, 4, None, 4, 1, "Who wrote:"),
            (9, None, None, 9, 0, "Elsewhere."),
        ]
    )


def test_reconstructs_interleaved_conversations_in_bounded_parts(spark):
    rng = random.Random(2)
    exchanges = [[], [], []]
    rows = []
    for turn in range(60):
        history = exchanges[turn] if turn < 3 else rng.choice(exchanges)
        quotes = [
            f"{'> ' * level}{text}" for level, text in enumerate(history[::-1], 1)
        ]
        history.append(f"Thanks. {generate_text(turn, 12)}.")
        rows.append((1, turn, "user", "\n".join([history[-1], *quotes])))

    conversations = build_conversations(
        messages(spark, rows), part_messages=8, template="%s: %s\n"
    )
    parts = conversations.orderBy("first_turn", "part").collect()

    assert max(len(part.messages) for part in parts) == 8
    for first_turn, texts in enumerate(exchanges):
        chat = "".join(part.chat for part in parts if part.first_turn == first_turn)
        assert chat == "".join(f"user: {text}\n" for text in texts)
    assert not re.search("Python|Arrow|Cartesian", get_physical_plan(conversations))


def test_fenced_code_is_not_treated_as_quote(spark):
    code = "```python\n>>> 1 + 2\n3\n```\nOr so."
    unfenced = ["> ```\n> >>> 1 + 2\nNo.\n~~~\n> 3", "```a```\n> No.\n```b```"]
    texts = [code, f"{code}\n> Or so.", *unfenced]
    linked = link_replies(
        messages(spark, [(1, n, "user", text) for n, text in enumerate(texts)])
    )
    assert bag(linked.select("turn", "text")) == bag(
        enumerate([code, code, "No.\n~~~", "```a```\n```b```"])
    )


@pytest.mark.parametrize("long_thread", [1_000, 12])
def test_random_threads_match_reference_implementation(spark, monkeypatch, long_thread):
    monkeypatch.setattr("sitesunset.llm.chat.LONG_THREAD", long_thread)
    rng, rows, expected = random.Random(4), [], []
    sentences = [generate_text(n, 2 + n % 5) for n in range(25)]
    for thread in range(30):
        turn_by_sentence = {}
        for turn in range(rng.randrange(1, 25)):
            levels = [set(rng.sample(sentences, rng.randrange(4))) for _ in range(3)]
            lines = [
                f"{'>' * level}{sentence}."
                for level, sampled in enumerate(levels)
                for sentence in sampled
            ]
            rows.append(
                (thread, turn, "user", "\n".join(rng.sample(lines, len(lines))))
            )
            candidates = []
            for level in (1, 2):
                votes = Counter()
                for sentence in levels[level]:
                    votes[turn_by_sentence.get(sentence)] += len(
                        sentence.replace(" ", "")
                    )
                eligible_turns = (
                    key
                    for key in votes.keys() - {None}
                    if votes[key] / votes.total() >= 0.2
                )
                candidates += [
                    (-level, votes[source_turn], source_turn, level)
                    for source_turn in eligible_turns
                ]
            parent = (
                max(candidates)[2:]
                if candidates
                else (turn - 1 if turn else None, None)
            )
            expected.append((thread, turn, *parent))
            turn_by_sentence |= dict.fromkeys(levels[0], turn)

    linked = link_replies(messages(spark, rows))

    assert bag(linked.select("conv_id", "turn", "parent_turn", "quote_level")) == bag(
        expected
    )


def test_short_threads_are_shuffled_and_parsed_once(spark):
    rows = [(thread, *message[1:]) for thread in range(20) for message in THREAD]

    conversations = build_conversations(messages(spark, rows))

    assert get_physical_plan(conversations).count("map_from_entries") == 1
    assert count_operator_rows(conversations, "Exchange") == len(rows)


@pytest.mark.parametrize("length", [1, 2, 129, 1_000])
def test_reply_chain_within_single_task_forms_one_conversation(spark, length):
    linked = link_replies(
        messages(spark, [(1, turn, "user", "Yes.") for turn in range(length)])
    )
    expected = [(turn, 0, turn) for turn in range(length)]
    assert bag(linked.select("turn", "first_turn", "position")) == bag(expected)


@pytest.mark.parametrize("long_thread", [1_000, 1])
def test_edge_case_messages_appear_exactly_once(spark, monkeypatch, long_thread):
    monkeypatch.setattr("sitesunset.llm.chat.LONG_THREAD", long_thread)
    long_text = "\n".join(generate_text(n, 10) for n in range(3_000))
    rows = [
        (None, None, None, None),
        (None, 1, "user", ""),
        (1, 0, "a", long_text),
        (1, 0, "a", long_text),
    ]
    rows += [(1, 1, "b", "Same."), (1, 1, "c", "> Same."), (1, 2, "a", ">" * 50_000)]

    linked = link_replies(messages(spark, rows))

    assert bag(linked.select("conv_id", "turn", "role", "text", "parent_turn")) == bag(
        [
            (None, None, "unknown", "", None),
            (None, 1, "user", "", None),
            (1, 0, "a", long_text, None),
            (1, 1, "b", "Same.", 0),
            (1, 1, "c", "", 0),
            (1, 2, "a", "", 1),
        ]
    )
    assert build_conversations(messages(spark, [])).count() == 0
