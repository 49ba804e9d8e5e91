"""Flattened reports for the operators that return nested spans or messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from sitesunset.llm.chat import build_conversations
from sitesunset.llm.personal_data import fit_detector
from sitesunset.llm.secret_scan import build_dictionary, fit_scanner


def build_secret_report(
    docs: DataFrame, findings: DataFrame, path: str = "path"
) -> DataFrame:
    """Report each document's candidate count and secrets, using a scanner trained on `findings`."""
    scanner = fit_scanner(findings, build_dictionary(docs))
    return scanner.summarize(docs, path).select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        _listed(col("secrets")).alias("spans"),
    )


def build_personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report each document's base span counts and SHA-256 digest, plus all detected spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return (
        fit_detector(examples)
        .find(docs)
        .select(
            "doc_id",
            *(
                count_base_spans(kind).alias(f"n_{kind}")
                for kind in ("email", "ip", "card", "phone")
            ),
            sha2(_listed(base_spans), 256).alias("base_sha256"),
            _listed(col("spans")).alias("spans"),
        )
    )


def build_conversation_report(messages: DataFrame) -> DataFrame:
    """Report each conversation, or part of a long one, in reply order with quoted text removed."""
    return build_conversations(messages).selectExpr(
        "conv_id",
        "first_turn",
        "branch",
        "part",
        "messages[0].parent_turn AS answers_turn",
        "size(messages) AS n_messages",
        "size(array_compact(messages.quote_level)) AS n_linked_by_quote",
        "array_join(messages.turn, ',') AS turns",
        "chat",
    )


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
