"""Tests for the language model against reference Kneser-Ney, and for the classifier on held-out documents."""

import math
from collections import Counter, defaultdict

import pytest

from skypass.llm import ngram_scoring, ngrams
from skypass.llm.kneser_ney import train_language_model
from skypass.llm.ngram_blocks import BROADCAST_SHARD, unpack_array
from skypass.llm.ngram_scoring import score_texts
from skypass.llm.ngrams import (
    END,
    KIND_MASK,
    MARK,
    N_FIXED_OUTCOMES,
    SHAPES,
    START,
    compute_token_keys,
)
from skypass.llm.perplexity import (
    classify_by_perplexity,
    filter_by_perplexity,
    select_trusted_documents,
)
from skypass.llm.queries import perplexity_quality
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    document_rows,
    make_documents_df,
    make_corpus_df,
    with_ignored_rows,
    write_corpus,
)


class ReferenceKneserNey:
    """Textbook implementation of interpolated modified Kneser-Ney, with n-grams stored as tuples."""

    def __init__(self, texts, model):
        self.model = model
        self.followers = defaultdict(dict)
        self.discounts = {}
        keys = compute_token_keys([text.encode() for text in texts])[0].tolist()
        self.words = {key for key in keys if key & KIND_MASK != MARK}
        self.n_outcomes = len(self.words) + N_FIXED_OUTCOMES
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(model.order, 0, -1):
            if length == 1:
                counts.update(
                    [(word & KIND_MASK,) for word in self.words if counts[word,] == 1]
                )
            n, lower_order_counts = Counter(counts.values()), Counter()
            estimates = all(n[k] for k in (1, 2, 3, 4)) and [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if estimates and min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def ngrams(self, text):
        keys = compute_token_keys([text.encode()])[0].tolist()
        keys = [
            key if key in self.words or key & KIND_MASK == MARK else key & KIND_MASK
            for key in keys
        ]
        ids = [START] * (self.model.order - 1) + keys + [END]
        return list(zip(*(ids[k:] for k in range(self.model.order)), strict=False))

    def probability(self, ngram):
        if not ngram:
            return 1 / self.n_outcomes
        if not (followers := self.followers[ngram[:-1]]):
            return self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def log_perplexity(self, text):
        ngrams = self.ngrams(text)
        oov_penalty = sum(ngram[-1] in SHAPES for ngram in ngrams) * math.log(
            self.n_outcomes
        )
        return (
            oov_penalty - sum(math.log(self.probability(ngram)) for ngram in ngrams)
        ) / len(ngrams)


def make_bilingual_rows(n_per_lang, seed):
    generators = {lang: TextGenerator(seed, lang) for lang in ("aa", "bb")}
    return [
        (k, generators[lang].prose(1 + k % 9), lang)
        for k, lang in enumerate([*generators] * n_per_lang)
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_scoring, "_TEXT_BYTES_PER_TASK", 300)
    monkeypatch.setattr(ngram_scoring, "_TEXT_BYTES_PER_PASS", 3000)
    train_rows = make_bilingual_rows(60, seed=1)
    eval_rows = [
        *make_bilingual_rows(8, seed=2),
        (100, "", "aa"),
        (101, "Ka, ### UNSEEN 12 " + "lo " * 20, "aa"),
    ]
    model = train_language_model(
        make_corpus_df(spark, train_rows), order, shard_bytes=5000, n_frequent=2000
    )
    references = {
        lang: ReferenceKneserNey(
            [row[1] for row in train_rows if row[2] == lang], model
        )
        for lang in ("aa", "bb")
    }

    context = references["aa"].ngrams(train_rows[0][1])[5][:-1]
    outcomes = [END, *SHAPES, *ngrams._REPEAT_LENGTHS, *references["aa"].words]
    assert sum(
        references["aa"].probability((*context, token)) for token in outcomes
    ) == pytest.approx(1)
    expected = {
        doc_id: references[lang].log_perplexity(text)
        for doc_id, text, lang in eval_rows
    }
    scores = score_texts(
        make_corpus_df(spark, eval_rows).repartition(3, "doc_id"), model
    )
    assert collect_by_doc_id(scores, "log_perplexity") == pytest.approx(
        expected, abs=1e-5
    )


def test_vocabulary_covers_all_training_words_per_language(spark):
    many_words = " ".join(f"w{k:05}" for k in range(70_000))
    long_word = "lo" * 80
    train_rows = [
        (0, many_words, "aa"),
        (1, f"{many_words} once {long_word}", "aa"),
        (2, "zwo zwo", "bb"),
    ]
    known = ["w00007", "w69998", "once", long_word]
    unknown = ["never", "zwo"]
    scores = score_texts(
        make_documents_df(spark, known + unknown),
        train_language_model(make_corpus_df(spark, train_rows)),
    )
    word_scores = {
        (known + unknown)[doc_id]: score
        for doc_id, score in collect_by_doc_id(scores, "log_perplexity").items()
    }
    assert (
        word_scores["w00007"] == word_scores["w69998"]
        and word_scores["never"] == word_scores["zwo"]
    )
    assert all(word_scores[word] != word_scores["never"] for word in known)


def test_frequent_word_does_not_skew_shards_and_duplicate_rows_count_once(spark):
    texts = [" ".join(f"the w{k}x{j}" for j in range(500)) for k in range(20)] + [None]
    docs = make_documents_df(spark, texts)
    model = train_language_model(
        with_ignored_rows(docs), shard_bytes=15_000, n_frequent=1000
    )
    sizes = Counter()
    for block in model.weights.collect():
        sizes[block.shard] += len(unpack_array(block["keys"], "<i8"))
    assert (
        sizes.pop(BROADCAST_SHARD) < 20
        and len(sizes) == 8
        and max(sizes.values()) < 1.1 * min(sizes.values())
    )
    expected = ReferenceKneserNey([text or "" for text in texts], model).log_perplexity(
        texts[0]
    )
    assert collect_by_doc_id(score_texts(docs, model), "log_perplexity")[
        0
    ] == pytest.approx(expected, abs=1e-5)


def test_training_documents_in_input_do_not_loosen_threshold(spark):
    generator = TextGenerator()
    words = [f"w{k}" for k in range(3000)]
    clean = [" ".join(generator.random.choices(words, k=100)) for _ in range(300)]
    # The last document is synthetic, deliberately corrupted text.
    docs = make_documents_df(spark, [*clean, clean[-1].replace(" ", " ### ")])
    predictions = classify_by_perplexity(
        docs, train_language_model(docs.where("doc_id < 150"))
    )
    assert collect_by_doc_id(predictions, "kept") == {
        doc_id: doc_id < 300 for doc_id in range(301)
    }


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_corpus_df(spark, make_bilingual_rows(300, seed=3)))


def test_keeps_unseen_clean_documents_and_drops_corrupted_ones(spark, model):
    generator = TextGenerator(5)
    # Deliberately corrupted texts.
    corrupted = [
        "### ".join(generator.words(80)),
        "!! ".join(generator.words(80)).upper(),
        " | ".join(generator.words(80)),
        "ka " * 200,
        " ".join("".join(generator.random.choices("qwxzjv", k=7)) for _ in range(80)),
        TextGenerator(6, "bb").prose(8),
    ]
    clean = [
        *make_bilingual_rows(100, seed=4),
        (200, "Ka.", "aa"),
        (201, generator.prose(20_000), "aa"),
    ]
    docs = make_corpus_df(
        spark, clean + [(1000 + k, text, "aa") for k, text in enumerate(corrupted)]
    )
    predictions = collect_by_doc_id(classify_by_perplexity(docs, model), "kept")
    assert predictions == {doc_id: doc_id < 1000 for doc_id in predictions} and len(
        predictions
    ) == len(clean + corrupted)


def test_handles_edge_case_rows_tied_scores_and_languages_without_a_model(
    unfriendly_session, model
):
    known_lang_rows = document_rows(
        [TextGenerator(7).prose(5)] * 9 + [TextGenerator(8).prose(5), None, "", " \n"]
    )
    unknown_lang_rows = [(20, "### $$$", "zz"), (21, "Ka.", None), (22, "", None)]
    docs = with_ignored_rows(
        make_corpus_df(unfriendly_session, known_lang_rows + unknown_lang_rows)
    )
    filtered = filter_by_perplexity(docs, model)
    assert filtered.columns == docs.columns
    assert collect_by_doc_id(filtered, "kept") == dict.fromkeys(
        [*range(10), 20, 21], "kept"
    )


def test_only_documents_labelled_good_and_not_toxic_are_trusted(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = make_corpus_df(spark, rows, "labels")
    assert collect_by_doc_id(
        select_trusted_documents(make_documents_df(spark, list("abcdef")), labels),
        "text",
    ) == {0: "a", 1: "b"}


def test_predictions_agree_with_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_language_model(
        select_trusted_documents(docs, labels.where("doc_id % 2 = 0"))
    )
    predictions = classify_by_perplexity(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        predictions.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert perplexity_quality(spark, write_corpus(tmp_path)).isEmpty()
