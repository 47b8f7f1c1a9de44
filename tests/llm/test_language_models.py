"""Test both language models against their textbook recursions, and the quality filter on held-out labels."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_texts,
    collect_by_id,
    replace_random_words,
    get_ngrams,
    generate_text,
    table,
)
from tillwise.functions.literals import create_literal_df
from tillwise.llm import corpus, kneser_ney, lm_scoring, packets, quality, vocabulary
from tillwise.llm.ngram_trie import LOG_STEP

TRAINING_TEXTS = {seed: generate_text(seed, seed % 50) for seed in range(200)} | {
    200: None,
    201: "One",
}
TRAINING_TEXTS[202] = " hot pair ".join(generate_text(202, 900).split())
SCORING_TEXTS = {
    seed: f"{generate_text(seed, seed % 50)} {'hot pair new ba' * (seed % 2)}"
    for seed in range(170, 230)
}
SCORING_TEXTS |= {
    300: " hot pair ".join(generate_text(300, 99).split()),
    **edge_case_texts(),
}


def count_ngrams(order):
    ngrams = [
        ngram for text in TRAINING_TEXTS.values() for ngram in get_ngrams(text, order)
    ]
    return Counter(ngram[start:] for ngram in ngrams for start in range(len(ngram)))


def group_by_context(counts):
    counts_by_context = defaultdict(dict)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]][ngram[-1]] = count
    return counts_by_context


@pytest.mark.parametrize(("order", "fan_out"), [(2, 256), (4, 5)])
def test_trie_scores_match_quantised_absolute_discounting(
    spark, monkeypatch, tmp_path, order, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(lm_scoring, "ENTRIES_PER_SHARD", 500)
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 4_000)
    counts_by_context = group_by_context(count_ngrams(order))
    totals = {
        context: sum(word_counts.values())
        for context, word_counts in counts_by_context.items()
    }

    def quantise(value):
        return 10 ** (LOG_STEP * round(log10(value) / LOG_STEP)) if value > 0 else 0

    def probability(ngram):
        word_counts = counts_by_context.get(ngram[:-1], {})
        total = totals.get(ngram[:-1])
        if len(ngram) == 1:
            return (word_counts.get(ngram[0], 0) + 0.1) / (
                total + 0.1 * (len(word_counts) + 1)
            )
        if not word_counts:
            return probability(ngram[1:])
        discounted_prob = quantise((word_counts.get(ngram[-1], 0) - 0.9) / total)
        backoff = quantise(0.9 * len(word_counts) / total)
        return discounted_prob + backoff * probability(ngram[1:])

    model = lm_scoring.train(
        table(spark, TRAINING_TEXTS), str(tmp_path / "a model"), order
    )
    assert lm_scoring.load(spark, str(tmp_path / "a model")) == model
    assert model.hot_pairs().counts.tolist() == [899]
    assert (model.tokens, model.words) == (totals[()], len(counts_by_context[()]))
    results = collect_by_id(lm_scoring.score(table(spark, SCORING_TEXTS), model))
    assert results.keys() == SCORING_TEXTS.keys()
    for doc_id, text in SCORING_TEXTS.items():
        ngrams = get_ngrams(text, order)
        assert results[doc_id] == pytest.approx(
            {
                "n_tokens": len(ngrams),
                "n_known": sum(ngram[-1] in counts_by_context[()] for ngram in ngrams),
                "base_score": sum(log10(probability(ngram[-1:])) for ngram in ngrams),
                "score": sum(log10(min(probability(ngram), 1)) for ngram in ngrams),
            }
        )


@pytest.mark.parametrize(("order", "head", "fan_out"), [(3, 40, 2), (4, 100_000, 256)])
def test_perplexities_match_kneser_ney_recursion(
    spark, monkeypatch, order, head, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(kneser_ney, "HEAD_NGRAMS", head)
    monkeypatch.setattr(kneser_ney, "NGRAMS_PER_SHARD", 2_000)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_TASK", 9_000)
    raw_counts = count_ngrams(order)
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts = {
        ngram: (
            raw_counts[ngram]
            if len(ngram) == order or ngram[0] == "start"
            else continuation_counts[ngram]
        )
        for ngram in raw_counts
    }
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    discounts = [
        kneser_ney.estimate_discounts(
            *(counts_of_counts[n + 1, k] for k in range(1, 5))
        )
        for n in range(order)
    ]
    counts_by_context = group_by_context(counts)
    totals = {
        context: sum(word_counts.values())
        for context, word_counts in counts_by_context.items()
    }

    def discount(context, count):
        return discounts[len(context)][min(count, 3) - 1] if count else 0

    backoff_mass = {
        context: sum(discount(context, count) for count in word_counts.values())
        for context, word_counts in counts_by_context.items()
    }

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(counts_by_context[()]) + 1)
        )
        context, count = ngram[:-1], counts.get(ngram, 0)
        if context not in totals:
            return lower_order_prob
        return (
            count - discount(context, count) + backoff_mass[context] * lower_order_prob
        ) / totals[context]

    assert sum(
        probability((b"ba", b"ban", word))
        for word in [*counts_by_context[()], b"unseen"]
    ) == pytest.approx(1)
    results = collect_by_id(
        kneser_ney.perplexity(
            table(spark, SCORING_TEXTS),
            kneser_ney.train(table(spark, TRAINING_TEXTS), order),
        )
    )
    assert results.keys() == SCORING_TEXTS.keys()
    for doc_id, text in SCORING_TEXTS.items():
        log_probs = [log10(probability(ngram)) for ngram in get_ngrams(text, order)]
        assert results[doc_id].pop("n_seen") == sum(
            len(ngram) == order and ngram in raw_counts
            for ngram in get_ngrams(text, order)
        )
        assert results[doc_id] == pytest.approx(
            {
                "n_tokens": len(log_probs),
                "log_probability": sum(log_probs),
                "perplexity": 10 ** (-sum(log_probs) / len(log_probs)),
            }
        )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(60, 20, 10, 5) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.estimate_discounts(60, 0, 10, 5) == kneser_ney.FALLBACK_DISCOUNTS


def test_models_trained_on_empty_corpus_assign_probability_one(spark):
    empty_df = table(spark, {})
    docs = table(spark, {1: "some words", 2: None})
    assert {
        row["score"]
        for row in collect_by_id(
            lm_scoring.score(docs, lm_scoring.train(empty_df))
        ).values()
    } == {0}
    results = collect_by_id(quality.classify(docs, kneser_ney.train(empty_df)))
    assert [(row["perplexity"], row["kept"]) for row in results.values()] == [
        (1, True),
        (1, True),
    ]


def test_threshold_is_computed_per_language(spark):
    noise_by_lang = {"en": 0, "xx": 20, None: 40}
    rows = [
        (
            noise + step,
            f"{generate_text(0, 30)} {'?? ' * (noise + step)}",
            lang,
            None,
            None,
        )
        for lang, noise in noise_by_lang.items()
        for step in range(11)
    ]
    rows += [(100 + step, "all tied", "yy", None, None) for step in range(11)] + [
        (200, "??", "zz", None, None)
    ]
    model = kneser_ney.train(table(spark, TRAINING_TEXTS, untidy=False), order=2)
    results = collect_by_id(
        quality.classify(
            create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
            model,
            percentile=80,
            margin=1,
        )
    )
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        9,
        10,
        29,
        30,
        49,
        50,
    }


def test_duplicates_do_not_skew_language_threshold(spark):
    # Synthetic, deliberately corrupted text.
    junk = "qq$$$ zz### " * 20
    duplicates_by_lang = {
        "none": [],
        "trusted": [TRAINING_TEXTS[49]] * 200,
        "junk": [junk] * 200,
    }
    duplicates_by_lang["nearly trusted"] = [
        replace_random_words(TRAINING_TEXTS[49], seed, 2) for seed in range(200)
    ]
    base_texts = [
        *(generate_text(seed, 60) for seed in range(400, 420)),
        TRAINING_TEXTS[49],
        junk,
    ]
    texts = [
        (text, lang)
        for lang, duplicates in duplicates_by_lang.items()
        for text in base_texts + duplicates
    ]
    docs = create_literal_df(
        spark,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    results = collect_by_id(
        quality.classify(
            docs, kneser_ney.train(table(spark, TRAINING_TEXTS, untidy=False))
        )
    )
    rejected_counts = Counter(
        texts[doc_id] for doc_id, row in results.items() if not row["kept"]
    )
    assert len(results) == len(texts)
    assert rejected_counts == {
        (junk, "none"): 1,
        (junk, "trusted"): 1,
        (junk, "nearly trusted"): 1,
        (junk, "junk"): 201,
    }
    assert len({row["threshold"] for row in results.values()}) == 1


def test_keeps_clean_and_drops_most_low_quality_held_out_documents(spark, sample_dir):
    docs, labels_df = (
        corpus.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_df = quality.sample_trusted_documents(docs, labels_df, max_documents=150)
    assert trusted_df.count() == 150
    held_out_df = quality.classify(docs, kneser_ney.train(trusted_df)).join(
        trusted_df, "doc_id", "left_anti"
    )
    labelled_df = held_out_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept)"
    )
    keep_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.35
