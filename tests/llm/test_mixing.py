"""Tests for source mixing: targets against an iterative reference, and the properties of dependent rounding."""

import math
import random
import re

import pytest

from skypass.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from skypass.llm.queries import source_mix
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus_df,
    with_ignored_rows,
    write_corpus,
)


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (sum(sizes.values()) - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            over_cap := {
                s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= over_cap


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_sources_meet_targets_within_one_word(unfriendly_session, tmp_path):
    rng = random.Random(1)
    n_docs = {"": 300, "B": 2, "a": 210, "empty": 3, "hot": 3000, "é": 330, None: 400}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    sizes = [0 if source == "empty" else rng.randrange(20) for source in sources]
    sizes[0] = 900
    rows = [
        (k, "w\t" * sizes[k] or None, "aa", source) for k, source in enumerate(sources)
    ]
    mix = (
        source_mix(unfriendly_session, write_corpus(tmp_path, documents=rows))
        .toPandas()
        .sort_values("doc_id")
    )
    assert mix["size"].tolist() == sizes

    docs_by_source = {
        source: mix[[doc_source == source for doc_source in sources]]
        for source in n_docs
    }
    totals = {source: docs["size"].sum() for source, docs in docs_by_source.items()}
    targets = reference_targets(
        totals, dict(zip(n_docs, (1, 2, 3, 1, 2, 3, 1), strict=True))
    )
    assert sum(targets[source] == 3 * totals[source] for source in n_docs) == 4
    for source, docs in docs_by_source.items():
        assert set(docs.source_size) == {
            totals[source]
        } and docs.target.to_numpy() == pytest.approx(targets[source])
        assert (
            abs(docs.taken.sum() - targets[source]) <= 1 and (docs.part > 0).sum() <= 1
        )
        rate = targets[source] / max(totals[source], 1)
        assert set(docs.copies[docs["size"] > 0]) <= {math.floor(rate), math.ceil(rate)}


def test_sampling_is_deterministic_and_unbiased_by_document_length(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "repeat('w ', if(id % 2 = 0, 1, 30)) AS text", "'s' AS source"
    )
    weights = make_weights_df(spark, {"s": 1})
    copies = collect_by_doc_id(plan_mix(docs, weights, share=0.3, fan_in=16), "copies")
    for parity in (0, 1):
        assert sum(
            n for doc_id, n in copies.items() if doc_id % 2 == parity
        ) == pytest.approx(1200, abs=100)
    assert (
        collect_by_doc_id(
            plan_mix(docs.repartition(5), weights, share=0.3, fan_in=16), "copies"
        )
        == copies
    )
    assert (
        collect_by_doc_id(
            plan_mix(docs, weights, share=0.3, fan_in=16, seed=1), "copies"
        )
        != copies
    )


@pytest.mark.parametrize(("share", "whole_documents"), [(0.4, False), (0.6, True)])
def test_documents_that_dominate_their_source_are_sampled_at_target_rate(
    spark, share, whole_documents
):
    columns = (
        "id AS doc_id",
        "repeat('w ', if(id < 1000, 500, 7)) AS text",
        "string(id % 1000) AS source",
    )
    docs = spark.range(10_000).selectExpr(*columns)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (1,)), share, whole_documents=whole_documents
    ).toPandas()
    assert (plan.taken / plan["size"]).groupby(
        plan["size"]
    ).mean().tolist() == pytest.approx([share] * 2, abs=0.04)
    if whole_documents:
        assert not plan.part.any()
    else:
        assert (plan.groupby("source").taken.sum() - share * 563).abs().max() < 1


def test_upsampling_preserves_columns(spark):
    rows = [
        (0, " é\n" + "w " * 199_999, "aa", "a"),
        (1, "two words"),
        (2, "no weight", "aa", "b"),
        (3, "", "aa", "a"),
    ]
    docs = with_ignored_rows(make_corpus_df(spark, rows))
    mixed = mix_sources(
        docs, make_weights_df(spark, {"a": 1, None: 1, "unused": 5}), share=2
    )
    assert mixed.columns == docs.columns
    expected = [(0, " é\nw"), *[rows[0][:2]] * 2, *[rows[1]] * 3]
    assert sorted(mixed.select("doc_id", "text", "copies").collect()) == [
        (*row, "copies") for row in expected
    ]


def test_query_plans_have_no_python_operators(spark, sample_dir, monkeypatch, capsys):
    def print_plan(df, label):
        df.explain()
        return df

    monkeypatch.setattr("skypass.llm.mixing.materialize", print_plan)
    source_mix(spark, sample_dir)
    plans = capsys.readouterr().out
    assert "aggregate(" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs)).isEmpty()
