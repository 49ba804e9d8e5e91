"""PII detection: regexes generate candidate spans, and boosted trees classify the ambiguous ones.

Four strict patterns produce the base spans, which are always reported. Looser patterns generate
additional, overlapping candidates, such as obfuscated email addresses or phone numbers without a
country code. Boosted trees score these on format and context features. Per-kind Platt scaling,
fitted on held-out candidates, converts each score to a probability, which is then thresholded.

Detection and redaction are a single projection of built-in functions, with no shuffle. Offsets are
zero-based code points, and end offsets are exclusive. A null text has no spans and stays null, and
identical texts get identical spans, once per row. Other columns are ignored or passed through;
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    col,
    concat,
    create_map,
    exists,
    exp,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from sitesunset.execution import materialize
from sitesunset.llm.boosting import Tree, fit_boosted_trees, predict_margin
from sitesunset.llm.corpus import bounded_sample
from sitesunset.llm.expressions import (
    count_matches,
    let,
    find_match_spans,
    mask_spans,
    empty_if_null,
    running,
    uniform,
)
from sitesunset.llm.logistic import fit_platt_scaling

PII_KINDS = ("email", "ip", "card", "phone", "ssn")
MAX_LABELLED_ROWS = 20_000
CALIBRATION_FRACTION = 0.3
# A false negative costs twice as much as a false positive.
MIN_PROBABILITY = 1 / 3

# Context keywords that typically precede PII, and ones that precede other numbers.
PERSONAL_CUES = (
    "address call card cell contact fax from host ip mail mobile phone ssn tel visa"
)
NON_PERSONAL_CUES = (
    "batch build code id invoice isbn item order part ref serial ticket total tracking"
)

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?:@|[\[(]at[\])])"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_DIGIT_PATTERN = "[0-9]"
_COUNT_FEATURE_PATTERNS = (r"\d", "[A-Za-z]", " ", "-", r"\.", ":", "::", r"[(\[]")
_DIAL_CODE_PATTERN = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?![0-9])"


class CandidateGenerator(NamedTuple):
    """Generates candidates from `pattern`. `cue` is a prefilter: texts without it cannot match."""

    kind: str
    cue: str
    pattern: str
    base: bool = False


# Possessive quantifiers and leading lookarounds keep matching linear and avoid stack overflows
# on long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        base=True,
    ),
    CandidateGenerator("ip", _DIGIT_PATTERN, r"(?<!\d)\d++(?:\.\d++){3}", base=True),
    CandidateGenerator("card", _DIGIT_PATTERN, r"\d(?:[ -]?\d)++", base=True),
    CandidateGenerator("phone", _DIGIT_PATTERN, r"\+\d[ ().\d-]+\d", base=True),
    CandidateGenerator(
        "email", _AT, rf"(?<!{_LOCAL}){_LOCAL}++ ?{_AT} ?{_LABEL}(?:{_DOT}{_LABEL})++"
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", _DIGIT_PATTERN, r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:[ .-]\d{4}){3})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        rf"(?=[+(\d])(?<![+\d]){_DIAL_CODE_PATTERN}(?:[ .-]?\d{{3,4}}){{2}}(?!\d)",
    ),
    CandidateGenerator(
        "ssn", _DIGIT_PATTERN, r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)"
    ),
)


class PiiDetector(NamedTuple):
    """Boosted trees with per-kind calibration curves. Without them, only base spans are found."""

    trees: Sequence[Tree] = ()
    curves: Mapping[str, tuple[float, float]] = {}
    min_probability: float = MIN_PROBABILITY

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the detected `spans` for each row."""
        return docs.select("doc_id", self.spans(col("text")).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with each span replaced by a placeholder such as `[EMAIL]`."""
        text = col("text")
        return docs.withColumn(
            "text", let(self.spans(text), lambda spans: mask_spans(text, spans))
        )

    def spans(self, text: Column) -> Column:
        """Return the detected spans as structs of `start`, `kind`, `end`, `base` and `probability`.

        Spans are sorted by start, then kind. Non-base spans contained in another span are dropped.
        """

        def score_candidate(candidate: Column) -> Column:
            base_probability = _passes_validation(candidate).cast("double")
            probability = when(candidate["base"], base_probability).otherwise(
                self._probability(candidate)
            )
            return struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("longest_first"),
                (~candidate["base"]).alias("added"),
                candidate["end"].alias("end"),
                candidate["kind"].alias("kind"),
                probability.alias("probability"),
            )

        scored = transform(_extract_candidates(empty_if_null(text)), score_candidate)
        selected = F.filter(
            scored, lambda span: span["probability"] >= self.min_probability
        )
        return let(sort_array(selected), _drop_covered_spans)

    def _probability(self, candidate: Column) -> Column:
        if not self.curves:
            return lit(0.0)
        map_args = (
            lit(arg) for kind, curve in self.curves.items() for arg in (kind, [*curve])
        )
        curve = create_map(*map_args)[candidate["kind"]]
        margin = let(
            _extract_features(candidate),
            lambda features: predict_margin(self.trees, features),
        )
        return 1 / (1 + exp(-curve[0] * margin - curve[1]))


def fit_detector(
    examples: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> PiiDetector:
    """Train a detector on at most `max_labelled_rows` short annotated texts.

    `examples` has `text` and `spans`, an array of structs with `kind`, `start` and `end`. A
    candidate is labelled positive if it exactly matches an annotated span. Kinds without
    calibration data produce no additional spans.
    """
    sample = bounded_sample(examples.select("text", "spans"), max_labelled_rows)
    candidate = col("found")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    candidates = sample.withColumn(
        "found", explode_outer(_extract_candidates(empty_if_null("text")))
    )
    labelled = materialize(
        candidates.where(~candidate["base"]).select(
            "found.kind",
            _extract_features(candidate).alias("features"),
            exists("spans", matches_candidate)
            .eqNullSafe(True)
            .cast("int")
            .alias("label"),
            (uniform("text") < CALIBRATION_FRACTION).alias("unseen"),
        )
    )
    trees = fit_boosted_trees(labelled.where("NOT unseen"))
    margin = F.round(predict_margin(trees, col("features")), 2)
    histogram = (
        labelled.where("unseen").groupBy("kind", margin, "label").count().collect()
    )
    kinds = sorted({row.kind for row in histogram}) if trees else []
    curves = {
        k: fit_platt_scaling([row[1:] for row in histogram if row.kind == k])
        for k in kinds
    }
    return PiiDetector(trees, curves)


def _extract_candidates(text: Column) -> Column:
    def generate(generator: CandidateGenerator) -> Column:
        kind = lit(generator.kind)
        base = lit(generator.base)
        matches = find_match_spans(text, generator.pattern)
        return transform(
            matches, lambda m: m.withField("kind", kind).withField("base", base)
        )

    candidates_by_cue = (
        when(
            text.rlike(cue),
            concat(*(generate(g) for g in CANDIDATE_GENERATORS if g.cue == cue)),
        )
        for cue in dict.fromkeys(generator.cue for generator in CANDIDATE_GENERATORS)
    )
    return flatten(array_compact(array(*candidates_by_cue)))


def _passes_validation(candidate: Column) -> Column:
    kind = candidate["kind"]
    digits = regexp_replace(candidate["value"], r"\D+", "")
    return (
        when(
            kind == "ip",
            candidate["value"].rlike(
                rf"^(?>{_OCTET_PATTERN})(?>\.{_OCTET_PATTERN}){{3}}$"
            ),
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(i % 2 == 0, digit).otherwise(doubled)) - ord("0")

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_features(candidate: Column) -> Column:
    def preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?i)\b(?:{'|'.join(cues.split())})\b\W*(?:\w+\W+){{0,2}}$"
        )

    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    format_features = (
        *(candidate["kind"] == kind for kind in PII_KINDS),
        _passes_validation(candidate),
        length(value),
        F.ascii(value),
        *(count_matches(value, pattern) for pattern in _COUNT_FEATURE_PATTERNS),
        value.rlike(r"\W[A-Za-z]{2,6}$"),
    )
    context_features = (
        before.rlike(r"\w[./-]?\z"),
        after.rlike(r"^[./-]?\w"),
        preceded_by(PERSONAL_CUES),
        preceded_by(NON_PERSONAL_CUES),
    )
    return array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_uncovered(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                ~span["added"] | (i == 0) | (span["end"] > get(running_max_end, i - 1))
            )

        return F.filter(spans, should_keep)

    def to_output_struct(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            array_position(lit(list(PII_KINDS)), span["kind"]).alias("rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
            (~span["added"]).alias("base"),
            span["probability"].alias("probability"),
        )

    filtered_spans = let(
        running(transform(spans, lambda span: span["end"]), greatest), filter_uncovered
    )
    sorted_spans = sort_array(transform(filtered_spans, to_output_struct))
    return transform(sorted_spans, lambda span: span.dropFields("rank"))
