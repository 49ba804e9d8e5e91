"""Check that operators using salting or per-partition sums give the same result after shuffle loss."""

import pytest
from pyspark.sql.functions import expr

from sitesunset.llm import queries
from sitesunset.llm.exact_duplicates import find_exact_duplicates
from sitesunset.llm.hard_negatives import mine_hard_negatives
from sitesunset.llm.token_alignment import count_links
from tests.llm.support import documents, generate_text
from tests.support import bag, losing_workers, settings

ROWS = [(n, generate_text(n % 3 and n, 20)) for n in range(300)]


def exact_copies(spark):
    return find_exact_duplicates(documents(spark, ROWS).repartition(5))


def hard_negatives(spark):
    embedding_expr = (
        "transform(sequence(1, 8), n -> sin(id * n) + cos(id % 4 * n)) AS embedding"
    )
    embeddings = (
        spark.range(200)
        .repartition(5)
        .selectExpr("id vec_id", "id % 4 label", embedding_expr)
    )
    return mine_hard_negatives(embeddings, expr("vec_id % 25 = 0"))


def token_links(spark):
    docs = documents(spark, ROWS).repartition(3)
    link_counts = count_links(docs, queries.load_standard_tokenizers(), fan_in=2)
    return link_counts.align(docs, max_resident_pairs=100)


@pytest.mark.parametrize("operator", [exact_copies, hard_negatives, token_links])
def test_result_is_unchanged_after_worker_loss(spark, operator):
    expected = bag(operator(spark))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with losing_workers(spark) as injected_failures:
            result = bag(operator(spark))

    assert injected_failures and expected and result == expected
