"""Secret scanning: a broad regex finds candidates, and a random forest filters out false positives.

A candidate is a password in a URL, an assigned value, a quoted passphrase or any long token. The
model is trained on labelled findings. Its features are the candidate's length, character
transitions and dictionary word coverage, the document path and the neighbouring words.

Positions are zero-based code point offsets, and end offsets are exclusive. Null text has no
candidates and stays null, and a null path is treated as empty. Duplicate rows each get the same
findings. Other columns are ignored or passed through, and empty input produces empty output.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.execution import materialize, create_scratch_dir
from sitesunset.llm.batches import Batches, iter_text_chunks
from sitesunset.llm.corpus import bounded_sample, row_key
from sitesunset.llm.expressions import (
    CONTEXT_CHARS,
    mask_spans,
    extract_matches,
    empty_if_null,
)

MAX_LABELLED_ROWS = 20_000
MIN_WORD_COUNT = 3
SHORTEST_WORD, LONGEST_WORD = 4, 16
NEIGHBOUR_WINDOW = 3

CANDIDATE_PATTERN = re.compile(
    r"""://[^\s:/@]*+:(?P<in_url>[^\s:/@]++)@"""
    r"""|[=:][ \t]*+(?:(["'])(?P<quoted>(?:(?!\2)\S){4,}+)\2"""
    r"""|["']?(?!//)(?P<assigned>[^\s"',;]{6,}))"""
    r"""|(?P<token>[\w+/-]{20,})"""
    r"""|(?i:pass(?:word|wd|phrase)|secret)["']?[ \t]*+[=:][ \t]*+(["'])(?P<phrase>.+?)\6""",
    re.ASCII,
)
# Keywords typically found near secrets, near benign values, and inside placeholder values.
SECRET_KEYWORDS = "apikey auth bearer credentials key pass passphrase passwd password pwd secret token"
BENIGN_KEYWORDS = (
    "checksum commit digest etag hash id integrity md revision sha uuid version"
)
PLACEHOLDER_PATTERN = re.compile(
    r"change|dummy|example|redacted|sample|xxxx|your|[<{*]|^\$", re.IGNORECASE
)
# Path keywords for config files, for tests and documentation, and for generated files.
PATH_KEYWORDS = (
    "conf config credentials deploy env ini prod secrets settings yaml yml",
    "doc docs example examples fixtures md mock readme sample test tests",
    "changelog dist lock log min sum vendor",
)
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_LETTERS_PATTERN = re.compile("[a-z]+")
_WORD_PATTERN = re.compile(f"[a-z]{{{SHORTEST_WORD},}}")


class SecretScanner(NamedTuple):
    """Classifies candidates using a dictionary (a `word` table) and a random forest.

    If `forest` is None, every candidate is reported as a secret.
    """

    dictionary: DataFrame
    forest: RandomForestClassificationModel | None
    min_probability: float = 0.5

    def findings(self, docs: DataFrame, path_col: str = "path") -> DataFrame:
        """Return `doc_id`, `start`, `end`, `probability` and `is_secret` for each candidate."""
        return (
            self._scored(docs, path_col).select("key.doc_id", "*").drop("key", "path")
        )

    def summarize(self, docs: DataFrame, path_col: str = "path") -> DataFrame:
        """Return `doc_id`, `n_candidates` and `secrets` (a sorted array of spans) for each row."""
        joined = self._per_row(docs, path_col, col("doc_id"))
        return joined.selectExpr(
            "doc_id", "nvl(n, 0) AS n_candidates", "nvl(spans, array()) AS secrets"
        )

    def redact(self, docs: DataFrame, path_col: str = "path") -> DataFrame:
        """Return `docs` with each secret replaced by `[SECRET]`."""
        joined = self._per_row(docs, path_col, struct("*").alias("row"))
        row = col("row").withField("text", mask_spans(col("row.text"), col("spans")))
        return joined.select(inline(array(row)))

    def _per_row(
        self, docs: DataFrame, path_col: str, passthrough: Column
    ) -> DataFrame:
        span = struct("start", "end", lit("secret").alias("kind"), "probability")
        doc_findings = self._scored(docs, path_col).distinct().groupBy("key", "path")
        doc_findings = doc_findings.agg(
            count("*").alias("n"),
            sort_array(collect_list(when(col("is_secret"), span))).alias("spans"),
        )
        rows = docs.select(
            row_key(), empty_if_null(path_col).alias("path"), passthrough
        )
        return skew_join(rows, doc_findings, ["key", "path"], "left")

    def _scored(self, docs: DataFrame, path_col: str) -> DataFrame:
        texts = docs.select(row_key(), empty_if_null(path_col).alias("path"), "text")
        candidates = _extract_candidates(texts, self.dictionary)
        probability = lit(1.0)
        if self.forest:
            candidates = self.forest.transform(
                candidates.withColumn("features", array_to_vector("features"))
            )
            probability = 1 - vector_to_array(col("probability"))[0]
        scored = candidates.select(
            "key", "path", "start", "end", probability.alias("probability")
        )
        return scored.withColumn(
            "is_secret", col("probability") >= self.min_probability
        )


def build_dictionary(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each `word` that occurs at least `MIN_WORD_COUNT` times.

    Adding text to the corpus never removes a word from the dictionary.
    """
    pattern = rf"(?<!\w)[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?!\w)"
    words = docs.select(
        explode_outer(extract_matches(col("text"), pattern)).alias("word")
    )
    counts = words.dropna().groupBy("word").count()
    return materialize(counts.where(col("count") >= MIN_WORD_COUNT).select("word"))


def compute_dictionary_coverage(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters `covered` by dictionary words, keyed by the `digest` of `letters`."""
    # The letters are ASCII, so cast to binary for constant-time substring access.
    texts = values.distinct().selectExpr(
        "xxhash64(letters) AS digest", "binary(letters) AS text"
    )
    substrings = (
        texts.selectExpr("*", "explode(sequence(1, length(text))) AS start")
        .selectExpr("*", f"explode(sequence({SHORTEST_WORD}, {LONGEST_WORD})) AS size")
        .where("start + size - 1 <= length(text)")
        .selectExpr(
            "digest", "start", "size", "string(substring(text, start, size)) AS word"
        )
    )
    words = skew_join(
        substrings.where("NOT contains(word, ' ')"), dictionary, "word", "left_semi"
    )
    positions = words.selectExpr(
        "digest", "explode(sequence(start, start + size - 1)) AS place"
    )
    return positions.groupBy("digest").agg(count_distinct("place").alias("covered"))


def fit_scanner(
    findings: DataFrame,
    dictionary: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
) -> SecretScanner:
    """Train a scanner on at most `max_labelled_rows` labelled findings.

    Each finding has a `path`, the `text` of its line, the `position` of any character in the value,
    and an `is_secret` label. Findings with a null label or no candidate at `position` are ignored.
    """
    labelled = findings.where("is_secret IS NOT NULL").select(
        empty_if_null("path").alias("path"),
        "text",
        "position",
        expr("int(is_secret) AS label"),
    )
    candidates = _extract_candidates(
        bounded_sample(labelled, max_labelled_rows), dictionary
    )
    examples = materialize(candidates.where("start <= position AND position < end"))
    if examples.isEmpty():
        return SecretScanner(dictionary, None)
    sorted_examples = examples.coalesce(1).sortWithinPartitions("features", "label")
    classifier = RandomForestClassifier(numTrees=50, maxDepth=10, seed=0)
    training_df = sorted_examples.select(
        "label", array_to_vector("features").alias("features")
    )
    # Save and reload: a newly fitted model references its session, which is not always serializable.
    model_path = f"{create_scratch_dir(findings.sparkSession, 'secret_scan')}/forest"
    classifier.fit(training_df).save(model_path)
    return SecretScanner(dictionary, RandomForestClassificationModel.load(model_path))


def _extract_candidates(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per candidate, replacing `text` with `start`, `end` and `features`."""
    passthrough_schema = rows.drop("text").schema
    candidate_ddl = "start int, end int, letters string, features array<double>"
    schema = StructType([*passthrough_schema, *StructType.fromDDL(candidate_ddl)])
    arrow_types = (pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64()))

    def scan_partition(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            records = [
                (row_idx, *candidate)
                for row_idx, (text, path) in enumerate(
                    zip(texts, chunk["path"].to_pylist())
                )
                for candidate in _describe(text.decode(errors="replace"), path)
            ]
            if records:
                row_indices, *columns = zip(*records)
                passthrough = (
                    chunk.select(passthrough_schema.names)
                    .take(list(row_indices))
                    .columns
                )
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, columns, arrow_types)], schema.names
                )

    candidates = materialize(rows.mapInArrow(scan_partition, schema))
    coverage = compute_dictionary_coverage(
        candidates.select("letters").dropna(), dictionary
    )
    with_letters = candidates.where("letters IS NOT NULL").withColumn(
        "digest", xxhash64("letters")
    )
    candidates = union_by_name(
        [
            skew_join(with_letters, coverage, "digest", "left"),
            candidates.where("letters IS NULL"),
        ]
    )
    features = array_append("features", expr("nvl(covered, 0) / (end - start)"))
    return candidates.withColumn("features", features).drop(
        "letters", "digest", "covered"
    )


def _describe(text: str, path: str) -> Iterator[tuple]:
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        path_words = set(_LETTERS_PATTERN.findall(path.lower()))
        features = (
            *(match.lastgroup == kind for kind in ("in_url", "token")),
            *_character_features(text[start:end]),
            *(
                not path_words.isdisjoint(keywords.split())
                for keywords in PATH_KEYWORDS
            ),
            *_context_features(before.lower(), after.lower()),
        )
        letters = " ".join(_WORD_PATTERN.findall(text[start:end].lower())) or None
        yield start, end, letters, [float(feature) for feature in features]


def _character_features(value: str) -> tuple:
    classes = [_CHAR_TO_CLASS.get(char, len(_CHAR_CLASSES)) for char in value]
    deltas = [ord(b) - ord(a) for a, b in pairwise(value)]
    counts = (
        *(classes.count(class_id) for class_id in range(len(_CHAR_CLASSES) + 1)),
        sum(char in string.hexdigits for char in value),
        sum(a != b for a, b in pairwise(classes)),
        deltas.count(0),
        deltas.count(1),
    )
    entropy = -sum(
        n / len(value) * log2(n / len(value)) for n in Counter(value).values()
    )
    return (
        len(value),
        entropy,
        bool(PLACEHOLDER_PATTERN.search(value)),
        *(n / len(value) for n in counts),
    )


def _context_features(before: str, after: str) -> Iterator[float]:
    """Yield keyword proximity on each side (1 if adjacent, 0 if absent), then an opening-quote flag."""
    for words in (
        _LETTERS_PATTERN.findall(before)[::-1],
        _LETTERS_PATTERN.findall(after),
    ):
        for keywords in (SECRET_KEYWORDS.split(), BENIGN_KEYWORDS.split()):
            proximities = (
                1 / distance
                for distance, word in enumerate(words[:NEIGHBOUR_WINDOW], 1)
                if word in keywords
            )
            yield next(proximities, 0)
    yield before.endswith(('"', "'"))
