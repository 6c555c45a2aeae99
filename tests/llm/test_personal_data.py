"""Tests for personal data (PII) detection. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skypass.llm.identifiers import mentions, find_validated_spans
from skypass.llm.personal_data import (
    BootstrapConfig,
    bootstrap_instances,
    find_personal_data,
)
from skypass.llm.queries import personal_data_spans
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    document_rows,
    make_documents_df,
    with_ignored_rows,
    write_corpus,
)


def reference_spans(text):
    """Find validated spans using simple backtracking regexes."""

    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn(value):
        return (
            sum(
                d if k % 2 == 0 else 2 * d - 9 * (d > 4)
                for k, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a_@.-+( )é٣07",
    "b.c",
    "a@b.c",
    "1.2",
    "0255.",
    "256",
    "4111 1111 ",
    "1111",
    "+1 555",
    "\n",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_backtracking_reference(text):
    assert find_validated_spans(text) == reference_spans(text)


def test_long_runs_take_linear_time():
    for run in ("a", "1", "+1", "a.", "1-"):
        assert not any(kind for kind, *_ in mentions(f"@ {run * 200_000}x"))
    assert [mention[:3] for mention in mentions("1 " * 500_000 + "1x")] == [
        (None, 0, 999_999)
    ]
    assert (
        find_validated_spans(
            "a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1 " + "0" * 5000 + ".1.1.1"
        )[0][0]
        == "ip"
    )


def test_counts_digest_and_spans_match_hand_computed_values(spark, tmp_path):
    text = "😀 10.0.0.1@example.com, 4111-1111-1111-1111; +44 20 7946 0958 but not 1.2.3.256 or 4111111111111112"
    result = personal_data_spans(
        spark,
        write_corpus(tmp_path, documents=document_rows([text, None, "", "In 1999."])),
    )
    spans = "email:2:22,ip:2:10,card:24:43,phone:45:61"
    no_matches = 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""
    assert collect_by_doc_id(result, *result.columns[1:]) == {
        0: (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        **dict.fromkeys([1, 2, 3], no_matches),
    }


def learned_values(docs, texts, *args):
    spans = collect_by_doc_id(find_personal_data(docs, *args), "spans")
    assert len(spans) == len(texts)
    return {
        texts[k][span.start : span.end]: span.kind
        for k in spans
        for span in spans[k]
        if not span.proven
    }


def test_bootstrapping_learns_new_identifiers_and_patterns_iteratively(
    unfriendly_session,
):
    generator = TextGenerator()
    first_hop = [f"555-01{k:02}" for k in range(12)]
    second_hop = ["(020) 7946 0001", "(020) 7946 0002"]
    phrases = [f"call me on +1 202 555 01{k:02}" for k in range(40)]
    phrases += [f"call me on {number}" for number in first_hop] + [
        f"our fax is {number}" for number in first_hop + second_hop
    ]
    phrases += [f"write to user{k}@example.com" for k in range(9)] + [
        "write to ann[at]example[dot]org"
    ]
    # Contexts with insufficient evidence: one without seeds, one with seeds of two kinds, and one with a single seed.
    phrases += [f"invoice no 2024-{k:04}" for k in range(20)] + [
        "see also 123-456-789",
        "posted from 777-777-777",
    ]
    phrases += [
        f"see also {value}"
        for k in range(8)
        for value in (f"10.0.0.{k}", f"a{k}@example.org")
    ]
    phrases += ["posted from 192.0.2.1"] * 50
    texts = [
        f"{generator.sentence()} {phrase} {chr(0x4E00 + k)} {generator.sentence()}"
        for k, phrase in enumerate(phrases)
    ]

    docs = with_ignored_rows(make_documents_df(unfriendly_session, texts))
    after_one_iteration = dict.fromkeys(first_hop, "phone") | {
        "ann[at]example[dot]org": "email"
    }
    assert (
        learned_values(docs, texts, None, BootstrapConfig(max_iterations=1))
        == after_one_iteration
    )
    assert learned_values(docs, texts) == after_one_iteration | dict.fromkeys(
        second_hop, "phone"
    )


def test_learns_new_identifier_kind_from_custom_seeds(spark):
    numbers = [f"ST{4000 + k}" for k in range(10)]
    texts = [f"Staff number: {number}" for number in numbers] + [
        TextGenerator().prose(20_000) + " Part AB1234 is sold out."
    ]
    seeds = spark.createDataFrame(
        [(number, "staff") for number in [*numbers[:8], None]],
        "value string, kind string",
    )
    assert learned_values(
        make_documents_df(spark, texts), texts, seeds
    ) == dict.fromkeys(numbers, "staff")


def test_pattern_learned_from_seed_names_captures_any_slot_value(spark):
    known = [
        f"{first} {last}"
        for first in ("Ada", "Bo", "Émile", "Kim")
        for last in ("Vale", "Orm", "Tull", "Ash")
    ]
    unseen = ["Io Wren", "Jean-Luc Van Oost", "@wren", "tully"]
    texts = [
        f"Dear Doctor {name}, {chr(0x4E00 + k)}"
        for k, name in enumerate(known + unseen)
    ]
    # Negative cases: a slot that mostly holds ordinary words, and capitalized words with no informative context.
    texts += [
        f"we spoke of {topic}; {chr(0x5E00 + k)}"
        for k, topic in enumerate(known + TextGenerator().words(200))
    ]
    texts += ["The Green Door is open."]
    seeds = spark.createDataFrame(
        [(name, "name") for name in known], "value string, kind string"
    )
    assert learned_values(
        make_documents_df(spark, texts), texts, seeds
    ) == dict.fromkeys(known + unseen, "name")


def reference_bootstrap(instances_by_pattern, known, config):
    for _ in range(config.max_iterations):
        error_probs = defaultdict(lambda: 1.0)
        for instances in instances_by_pattern.values():
            by_kind = defaultdict(list)
            for kind, confidence in filter(None, map(known.get, instances)):
                by_kind[kind].append(confidence)
            total = sum(
                1 if instance in known else config.unknown_weight
                for instance in instances
            )
            evidence, support, kind = max(
                ((math.fsum(c), len(c), k) for k, c in by_kind.items()),
                default=(0, 0, ""),
            )
            if (
                support >= config.min_support
                and evidence / (total + 1) >= config.min_confidence
            ):
                for instance in instances:
                    error_probs[instance, kind] *= 1 - evidence / (total + 1)
        worst_to_best = sorted(
            (
                (error_prob, kind, instance)
                for (instance, kind), error_prob in error_probs.items()
            ),
            reverse=True,
        )
        known = {
            instance: (kind, 1 - error_prob)
            for error_prob, kind, instance in worst_to_best
        } | known
    return known


def test_bootstrap_scores_match_reference(spark):
    rng = random.Random(3)
    config = BootstrapConfig(min_support=3, min_confidence=0.47, max_iterations=2)
    instances_by_pattern = {
        f"p{k}": {
            (5 * k + rng.randrange(40)) % 300 for _ in range(rng.randrange(4, 14))
        }
        for k in range(60)
    }
    seeds = {
        instance: ("abc"[instance // 100], 1.0)
        for instance in rng.sample(range(300), 90)
    }
    edges_df = spark.createDataFrame(
        [(i, p) for p in instances_by_pattern for i in instances_by_pattern[p]],
        "instance bigint, pattern string",
    )
    seeds_df = spark.createDataFrame(
        [(i, *seed) for i, seed in seeds.items()], ["instance", "kind", "confidence"]
    )
    expected = reference_bootstrap(instances_by_pattern, seeds, config)
    actual = {
        i: (kind, pytest.approx(confidence))
        for i, kind, confidence in bootstrap_instances(
            edges_df, seeds_df, config
        ).collect()
    }
    assert len(expected) > 150 and actual == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert personal_data_spans(spark, write_corpus(tmp_path)).isEmpty()
