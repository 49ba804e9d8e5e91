"""Turning threads whose messages quote each other into conversations without the quotes.

A line's quote level is the number of `>` before it, or 0 inside the author's own code fence. The
text at each level is cut into passages, which are normalized and hashed. A quoted passage is joined
to the latest earlier message of the thread that wrote it. A message answers the one that it quotes
most at its lowest level that can be traced, or else the one just before it.

The first of the most direct answers to a message continues its conversation, and each other answer
starts a new one, so every message appears once. All steps are built-in functions. A short thread is
shuffled once and then parsed, linked and ordered by one task; a long one is spread over many.

`messages` has `conv_id` (the thread), `turn` (the order of posting), `role` and `text`; other
columns are ignored. Repeated rows count once. Null threads form one thread, null turns come first,
messages with the same turn do not answer each other, a null role is `unknown` and a null text is
empty. An empty table gives no conversations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    ltrim,
    map_entries,
    map_from_entries,
    nullif,
    rank,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.algorithms.timeline import running_max, add_range_slices
from sitesunset.execution import materialize
from sitesunset.llm.expressions import let, empty_if_null

MESSAGES_PER_PART = 64
CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"
# A message is traced as quoted if it wrote at least this share of the text at a level.
MIN_QUOTED_SHARE = 0.2
# A thread with more messages is traced by many tasks.
LONG_THREAD = 1_000

_QUOTE_PREFIX_PATTERN = r"^[> \t]*+"
_BEFORE_CODE_FENCE_PATTERN = r"\r?\n(?=[ \t]*+(?:```++(?!.*`)|~~~))"
_ATTRIBUTION_PATTERN = r"(?i)(?:wrote|writes|said|schrieb|a écrit|escribió) ?: *$"
_SENTENCE_END_PATTERN = r"[.!?]|\n\n"
_UNQUOTED_LEVEL = 2**31 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """Per message: `conv_id`, `turn`, `role`, its own `text`, and its place in a conversation.

    The place is the `parent_turn` that it answers, the `quote_level` that showed this (null if none
    did), the `first_turn` and the `branch` that name its conversation, and its `position` from 0.
    """
    return union_by_name(_link_threads(messages))


def build_conversations(
    messages: DataFrame,
    part_messages: int = MESSAGES_PER_PART,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """`conv_id`, `first_turn`, `branch`, `part`, the `messages` in reply order, and their `chat`.

    A conversation continues in a new part after every `part_messages` messages. `template` formats
    the role and the text of each.
    """
    message = struct("position", "turn", "parent_turn", "quote_level", "role", "text")
    part = floor(col("position") / part_messages).alias("part")
    in_order = sort_array(collect_list(message)).alias("messages")
    gathered = union_by_name(
        linked.groupBy("conv_id", "first_turn", "branch", part).agg(in_order)
        for linked in _link_threads(messages)
    )
    formatted = transform(
        "messages", lambda m: format_string(template, m["role"], m["text"])
    )
    return gathered.withColumn("chat", array_join(formatted, ""))


def split_threads_by_size(messages: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The messages of the threads that one task can take, and those of longer ones, if any."""
    rows = messages.select("conv_id", "turn", "role", "text")
    sizes = rows.groupBy(xxhash64("conv_id").alias("thread")).count()
    long = materialize(sizes.where(col("count") > LONG_THREAD))
    if long.isEmpty():
        return rows, None
    same = [xxhash64("conv_id") == col("thread")]
    return skew_join(rows, long, same, "left_anti"), skew_join(
        rows, long, same, "left_semi"
    )


def _link_threads(messages: DataFrame) -> list[DataFrame]:
    """Short and long threads apart, so that the former can be grouped without another shuffle."""
    short, long = split_threads_by_size(messages)
    in_one_task = _link_short_threads(short)
    return [in_one_task] if long is None else [in_one_task, _link_long_threads(long)]


def _link_short_threads(messages: DataFrame) -> DataFrame:
    """Every window and group here is within a thread, so only the first step shuffles."""
    posted = Window.partitionBy("conv_id").orderBy("turn", "hash")
    places = {
        "message": dense_rank().over(posted) - 1,
        "is_repeat": row_number().over(posted) > rank().over(posted),
    }
    numbered = _add_message_hash(messages.repartition("conv_id")).withColumns(places)
    parsed = numbered.where("NOT is_repeat").withColumn(
        "levels", _group_text_by_quote_level(col("text"))
    )

    # Every message quotes the empty passage, so that row carries its content.
    content = struct("turn", "hash", "role", _extract_unquoted_text().alias("text"))
    mentions = parsed.select("*", inline(_hash_passages("levels"))).select(
        *("conv_id", "passage", "turn", "message", "level", "chars"),
        when(col("level") == _UNQUOTED_LEVEL, content).alias("content"),
    )
    is_original = col("level") == 0
    so_far = Window.partitionBy("conv_id", "passage").orderBy(
        "turn", is_original, "message"
    )
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    authors = {
        name: F.max(when(is_original, col(own))).over(so_far)
        for name, own in (("parent", "message"), ("parent_turn", "turn"))
    }
    traced = mentions.withColumns(authors).withColumnRenamed("conv_id", "thread")
    answers = _select_most_quoted_parent(traced, ["parent", "parent_turn"], ["content"])

    chain = Window.partitionBy("thread", "first").orderBy("message")
    chain = chain.rowsBetween(Window.unboundedPreceding, 0)
    return _add_root_message(answers).select(
        col("thread").alias("conv_id"),
        *("content.turn", "content.role", "content.text", "parent_turn"),
        nullif("level", lit(_UNQUOTED_LEVEL)).alias("quote_level"),
        F.first("content.turn").over(chain).alias("first_turn"),
        F.first("content.hash").over(chain).alias("branch"),
        (row_number().over(chain) - 1).cast("long").alias("position"),
    )


def _link_long_threads(messages: DataFrame) -> DataFrame:
    parsed = _add_message_hash(messages).select(
        xxhash64("conv_id").alias("thread"),
        struct("conv_id", "turn", "hash").alias("message"),
        "role",
        _group_text_by_quote_level(col("text")).alias("levels"),
    )
    contents = {"text": _extract_unquoted_text(), "mentions": _hash_passages("levels")}
    parsed = materialize(parsed.withColumns(contents).drop("levels"))
    mentions = parsed.select("thread", "message", inline("mentions"))
    mentions = mentions.withColumn("passage", xxhash64("thread", "passage"))

    is_original = col("level") == 0
    order = ("message.turn", is_original, "message.hash")
    author = when(is_original, col("message"))
    traced = running_max(
        add_range_slices(mentions, "passage", order), "passage", order, author, "parent"
    )
    answers = _select_most_quoted_parent(traced, ["parent"]).where("parent IS NOT NULL")
    parents = materialize(answers.drop("thread"))

    places = parents.join(_compute_chain_positions(parents), "message", "left")
    first = coalesce("first", "message")
    cleaned = parsed.select("message", "role", "text").dropDuplicates(["message"])
    return cleaned.join(places, "message", "left").select(
        *("message.conv_id", "message.turn", "role", "text"),
        col("parent.turn").alias("parent_turn"),
        nullif("level", lit(_UNQUOTED_LEVEL)).alias("quote_level"),
        first["turn"].alias("first_turn"),
        first["hash"].alias("branch"),
        coalesce("position", lit(0)).alias("position"),
    )


def _add_message_hash(messages: DataFrame) -> DataFrame:
    """Adds the `hash` that tells messages with the same turn apart."""
    filled = {"role": coalesce("role", lit("unknown")), "text": empty_if_null("text")}
    return messages.withColumns(filled).withColumn("hash", xxhash64("role", "text"))


def _extract_unquoted_text() -> Column:
    own = regexp_replace(empty_if_null(col("levels")[0]), r"\n{3,}", "\n\n")
    return btrim(own, lit("\n"))


def _group_text_by_quote_level(text: Column) -> Column:
    """A map from quote level to its text, without lines like "Kim wrote:" that open a quote."""

    def parse(line: Column, fenced: Column) -> Column:
        marks = regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = length(translate(marks, " \t", "")).alias("level")
        quoted = struct(level, ltrim(line, lit("> \t")).alias("body"))
        own = struct(lit(0).alias("level"), line.alias("body"))
        return when(
            ~fenced & ltrim(line, lit(" \t")).startswith(">"), quoted
        ).otherwise(own)

    def parse_all(blocks: Column) -> Column:
        def parse_block(block: Column, at: Column) -> Column:
            fenced = (at % 2 == 1) & (at < size(blocks) - 1)
            return transform(split(block, r"\r?\n"), lambda line: parse(line, fenced))

        return flatten(transform(blocks, parse_block))

    def by_level(lines: Column) -> Column:
        def placed(line: Column, at: Column) -> Column:
            following = greatest(
                *(get(lines, at + step)["level"] for step in (0, 1, 2))
            )
            opens_quote = (following > line["level"]) & line["body"].rlike(
                _ATTRIBUTION_PATTERN
            )
            fields = (
                line["level"].alias("level"),
                at.alias("at"),
                line["body"].alias("body"),
            )
            return when(~opens_quote, struct(*fields))

        return sort_array(array_compact(transform(lines, placed)))

    def gather(lines: Column) -> Column:
        def is_edge(at: Column) -> Column:
            return ~get(lines, at - 1)["level"].eqNullSafe(get(lines, at)["level"])

        def texts(edges: Column) -> Column:
            def text_from(start: Column, number: Column) -> Column:
                own = F.slice(lines, start + 1, edges[number + 1] - start)
                return struct(lines[start]["level"], array_join(own["body"], "\n"))

            return transform(F.slice(edges, 1, size(edges) - 1), text_from)

        return let(F.filter(sequence(lit(0), size(lines)), is_edge), texts)

    # With a line before the first, every second block is one that a fence opens.
    blocks = split(concat(lit("\n"), text), _BEFORE_CODE_FENCE_PATTERN)
    return map_from_entries(let(let(let(blocks, parse_all), by_level), gather))


def _split_passages(text: Column) -> Column:
    """Sentences, which survive rewrapping, and lines that end none, as in lists and code."""

    def cut(normalized: Column) -> Column:
        lines = F.filter(
            split(normalized, "\n"), lambda line: ~line.rlike(_SENTENCE_END_PATTERN)
        )
        pieces = concat(split(normalized, _SENTENCE_END_PATTERN), lines)
        unwrapped = transform(pieces, lambda piece: replace(piece, lit("\n")))
        return array_remove(array_distinct(unwrapped), "")

    unspaced = replace(lower(text), lit(" "))
    return let(regexp_replace(unspaced, r"[^a-z.!?\n\p{L}\p{N}]+", ""), cut)


def _hash_passages(levels: str) -> Column:
    """The hash of each `passage` in the map of `levels`, with its `level` and its `chars`."""

    def mention(words: Column, level: Column) -> Column:
        chars = greatest(length(words), lit(1)).alias("chars")
        return struct(xxhash64(words).alias("passage"), level.alias("level"), chars)

    def at_level(entry: Column) -> Column:
        return transform(
            _split_passages(entry["value"]), lambda words: mention(words, entry["key"])
        )

    # Every message also writes and quotes the empty passage, which leads to the one before it.
    empty = array(*(mention(lit(""), lit(level)) for level in (0, _UNQUOTED_LEVEL)))
    return concat(flatten(transform(map_entries(levels), at_level)), empty)


def _select_most_quoted_parent(
    traced: DataFrame, author: list[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Per `thread` and `message`: the `author` that it answers, if any, and at which `level`.

    `author` names the column `parent` and any that depend on it. Each of the `carried` columns has
    a value in one row of a message, and keeps it.
    """
    at_level = ("thread", "message", "level")
    kept = [F.first(name, ignorenulls=True).alias(name) for name in carried]
    quotes = traced.where("level > 0").groupBy(*at_level, *author)
    share = F.sum("chars") / F.sum(F.sum("chars")).over(Window.partitionBy(*at_level))
    votes = quotes.agg(share.alias("share"), *kept)
    counts = (col("share") >= MIN_QUOTED_SHARE) & col("parent").isNotNull()
    best = F.max(when(counts, struct(-col("level"), "share", *author, "level")))
    chosen = votes.groupBy("thread", "message").agg(best.alias("best"), *kept)
    return chosen.select(
        "thread", "message", *carried, *(f"best.{n}" for n in (*author, "level"))
    )


def _add_root_message(answers: DataFrame) -> DataFrame:
    """Adds the number of each conversation's `first` message, where threads are numbered from 0.

    A thread's links fit into one short array. Each sweep doubles how far back they lead.
    """

    def doubled(links: Column, _: Column) -> Column:
        return transform(links, lambda earlier: links[earlier])

    rivals = Window.partitionBy("thread", "parent").orderBy("level", "message")
    continued = when(row_number().over(rivals) == 1, col("parent"))
    thread = Window.partitionBy("thread").orderBy("message")
    thread = thread.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sweeps = sequence(lit(0), floor(log2(size("links"))))
    followed = when(col("message") == 0, aggregate(sweeps, "links", doubled))
    return (
        answers.withColumn("link", coalesce(continued, "message"))
        .withColumn("links", collect_list("link").over(thread).cast("array<int>"))
        .withColumn("first", F.first(followed).over(thread)[col("message")])
    )


def _compute_chain_positions(parents: DataFrame) -> DataFrame:
    """For each `message` that continues a conversation, its `first` message and its `position`.

    Each pass doubles how far back a message sees, so a chain of n messages takes log n passes. A
    message that has found its first one is not written again.
    """
    closest = F.min(struct("level", "message"))["message"].alias("message")
    heirs = parents.groupBy(col("parent").alias("first")).agg(closest)
    unfinished = heirs.selectExpr("message", "first", "1L AS position", "false AS done")
    unfinished, finished = materialize(unfinished), []
    while not unfinished.isEmpty():
        chains = union_by_name([unfinished, *finished])
        further = chains.selectExpr(
            "message AS first", "struct(first, position, done) AS up"
        )
        doubled = materialize(
            unfinished.join(further, "first", "left").selectExpr(
                "message",
                "nvl(up.first, first) AS first",
                "position + nvl(up.position, 0) AS position",
                "nvl(up.done, true) AS done",
            )
        )
        unfinished = doubled.where("NOT done")
        finished.append(doubled.where("done"))
    return union_by_name(finished or [unfinished])
