"""Test that duplicate passages remain only in their first document and other text is unchanged."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    random_words,
    make_documents_df,
    table,
    replace_random_words,
)
from tests.shuffle_files import measure_shuffle_bytes
from viewlens.llm import match_starts, queries, short_matches, tables
from viewlens.llm.chaining import GAP_COST, align_chain, score_chains, chain_anchors
from viewlens.llm.passages import PassageConfig, find_passages, remove_passages
from viewlens.operators import joins


def test_removes_only_duplicate_passages(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 10)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(1)
    frequent, short, fuzzy, fragmented = (
        random_words(rng, n) for n in (50, 49, 150, 60)
    )
    edited = [*fuzzy[:30], "x", *fuzzy[31:60], "y", "z", *fuzzy[60:90], *fuzzy[100:]]
    # (passage, should_remove) pairs. All seeds of the last passages occur in earlier documents.
    cases = [
        (frequent, False),
        *[(frequent, True)] * 60,
        ([word.upper() for word in frequent], True),
    ]
    cases += [(short, False), (short, False), (fuzzy, False), (edited, True)]
    cases += [
        (fragmented[:40], False),
        (fragmented[15:], False),
        (fragmented, False),
        (fragmented, True),
    ]
    contexts = [
        (random_words(rng, n % 30), random_words(rng, n % 7)) for n in range(len(cases))
    ]

    texts = [
        prefix + passage + suffix
        for (passage, _), (prefix, suffix) in zip(cases, contexts)
    ]
    rows = remove_passages(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    for row, text, (_, should_remove), (prefix, suffix) in zip(
        rows, texts, cases, contexts, strict=True
    ):
        assert row.text.split() == (prefix + suffix if should_remove else text)


def test_finds_passages_regardless_of_edit_positions(spark):
    rng, pairs = random.Random(3), []
    for length, step in ((55, 8), (199, 8), (54, 5), (304, 5)):
        source = random_words(rng, length)
        pairs.append(
            (source, ["x" if n % step == step - 1 else w for n, w in enumerate(source)])
        )
    for length in (50, 75, 100) * 10:
        prefix, middle, suffix = (random_words(rng, n) for n in (4, length - 8, 4))
        pairs.append(
            (
                prefix + middle + suffix,
                prefix + replace_random_words(rng, middle, length // 5) + suffix,
            )
        )
    source = random_words(rng, 65)
    pairs.append((source, [word for n, word in enumerate(source) if n % 6 != 5]))
    duplicate = random_words(rng, 54)
    pairs.append(([word for n, word in enumerate(duplicate) if n % 5 != 4], duplicate))

    texts, expected = [], set()
    for i, (source, duplicate) in enumerate(pairs):
        texts += [source, random_words(rng, i) + duplicate + random_words(rng, i % 3)]
        expected.add((2 * i + 1, i, len(duplicate), 2 * i))
    unmatched_source = random_words(rng, 100)
    texts += [
        unmatched_source,
        [
            "x" if n > 4 and n % 4 == 0 else word
            for n, word in enumerate(unmatched_source)
        ],
    ]
    passages_df = find_passages(make_documents_df(spark, texts)).drop(
        "char_start", "char_end"
    )
    assert set(map(tuple, passages_df.collect())) == expected


@pytest.mark.parametrize("share_holders", [4, 4096])
def test_near_duplicate_matches_source_despite_earlier_fragments(
    spark, monkeypatch, share_holders
):
    monkeypatch.setattr(short_matches, "_SHARE_HOLDERS", share_holders)
    rng = random.Random(4)
    source = random_words(rng, 60)
    passages = [
        *[source[:40], source[15:]] * 10,
        source,
        [*source[:30], "x", *source[31:]],
    ]
    texts = [
        random_words(rng, 5) + passage + random_words(rng, 5) for passage in passages
    ]
    passages_df = find_passages(make_documents_df(spark, texts)).drop(
        "char_start", "char_end"
    )
    assert list(map(tuple, passages_df.collect())) == [(21, 5, 60, 20)]


def test_context_of_common_phrases_is_not_shuffled(spark):
    rng = random.Random(5)
    phrases = [random_words(rng, 4) for _ in range(200)]
    texts = [
        [word for _ in range(40) for word in rng.choice(phrases) + random_words(rng, 6)]
        for _ in range(400)
    ]
    texts.append(["x" if n % 5 == 4 else word for n, word in enumerate(texts[0][:54])])
    documents = make_documents_df(spark, texts)
    passages_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_passages(documents)
    )
    assert list(map(tuple, passages_df.drop("char_start", "char_end").collect())) == [
        (400, 0, 54, 0)
    ]
    assert shuffle_bytes / sum(len(" ".join(text)) for text in texts) < 4


def test_multi_wave_search_finds_all_passages(spark, monkeypatch):
    monkeypatch.setattr(match_starts, "_SMALLEST_WAVE_BYTES", 1)
    rng = random.Random(6)
    sources = [random_words(rng, 3_000) for _ in range(10)]
    duplicates = [
        ["x" if n % 5 == 4 else w for n, w in enumerate(text[70:124])]
        for text in sources
    ]
    passages_df = find_passages(make_documents_df(spark, sources + duplicates)).drop(
        "char_start", "char_end"
    )
    assert sorted(map(tuple, passages_df.collect())) == [
        (10 + n, 0, 54, n) for n in range(10)
    ]


def test_additional_waves_do_not_reshuffle_corpus(spark, monkeypatch):
    rng = random.Random(7)
    sources = [random_words(rng, 3_000) for _ in range(40)]
    duplicates = [
        ["x" if n % 5 == 4 else w for n, w in enumerate(text[70:124])]
        for text in sources
    ]
    documents = make_documents_df(spark, sources + duplicates)
    shuffle_bytes = {}
    for num_waves in (1, 4):
        monkeypatch.setattr(
            short_matches, "wave_count", lambda *_, num_waves=num_waves: num_waves
        )
        passages_df, shuffle_bytes[num_waves] = measure_shuffle_bytes(
            spark, lambda: find_passages(documents)
        )
        passages_df = passages_df.drop("char_start", "char_end")
        assert sorted(map(tuple, passages_df.collect())) == [
            (40 + n, 0, 54, n) for n in range(40)
        ]
    assert shuffle_bytes[4] < 1.1 * shuffle_bytes[1]


def test_finds_passage_when_many_documents_share_line_below_min_length(spark):
    rng = random.Random(8)
    shared_line = random_words(rng, 44)
    texts = [
        random_words(rng, 10) + shared_line + random_words(rng, 10) for _ in range(600)
    ]
    texts.append(
        ["x" if n % 5 == 4 else word for n, word in enumerate(texts[555][10:])]
    )
    passages_df = find_passages(make_documents_df(spark, texts)).drop(
        "char_start", "char_end"
    )
    assert list(map(tuple, passages_df.collect())) == [(600, 0, 54, 555)]


def test_removes_long_shingles_repeated_across_sample_documents(spark, sample_dir):
    original_texts = dict(
        tables.documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    seen_shingles = set()
    seen_seeds = set()
    num_changed = 0
    for row in (
        queries.texts_without_repeats(spark, sample_dir).orderBy("doc_id").collect()
    ):
        text = original_texts.pop(row.doc_id)
        shingles = brute_force.word_shingles(text, 50)
        seeds = brute_force.word_shingles(text, 8)
        assert not brute_force.word_shingles(row.text, 50) & shingles & seen_shingles
        assert len(text.split()) - len(row.text.split()) == row.removed_words
        assert row.text == text or seeds & seen_seeds
        num_changed += row.text != text
        seen_shingles |= shingles
        seen_seeds |= seeds
    assert not original_texts and 50 < num_changed < 300


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    a, b, long_text = (" ".join(random_words(rng, n)) for n in (60, 60, 250_000))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, f"{b}\n{b}"),
        (None, f"é {a}\n\nend"),
        (3, None),
        (4, ""),
    ]
    documents = table(
        spark,
        [
            *rows,
            (5, long_text),
            (6, f"{long_text} more"),
            (7, "la " * 900),
            (8, "la " * 70),
        ],
    )
    deduped_df = remove_passages(documents)
    assert deduped_df.columns == documents.columns
    expected = [(1, a), (1, a), (2, ""), rows[3], (None, "é end"), (3, None), (4, "")]
    expected += [(5, long_text), (6, "more"), (7, "la " * 900), (8, "")]
    assert sorted(map(str, (row[:2] for row in deduped_df.collect()))) == sorted(
        map(str, expected)
    )


def test_empty_input_returns_no_passages(spark):
    passages_df = find_passages(table(spark, []))
    assert (
        passages_df.columns
        == "doc_id first_word n_words char_start char_end source_id".split()
    )
    assert passages_df.collect() == []


def test_config_rejects_min_words_too_small_for_seed():
    with pytest.raises(ValueError):
        PassageConfig(min_words=10)


@pytest.mark.parametrize("seed", range(5))
def test_chain_scores_match_quadratic_recurrence(seed):
    rng = random.Random(seed)
    matches = sorted(
        (rng.randrange(300), rng.randrange(300), rng.randint(5, 20)) for _ in range(80)
    )
    expected = []
    for start, source_start, length in matches:
        candidate_scores = [
            score - GAP_COST * (start - a - n + source_start - b - n)
            for score, (a, b, n) in zip(expected, matches)
            if a + n <= start and b + n <= source_start
        ]
        expected.append(length + max([0, *candidate_scores]))
    assert score_chains(matches)[0] == pytest.approx(expected)


def test_out_of_order_anchors_form_separate_chain():
    anchors = [(0, 100), (10, 110), (30, 133), (45, 5), (60, 160)]
    assert chain_anchors(anchors, 8, 12) == [
        [(0, 100), (10, 110), (30, 133), (60, 160)],
        [(45, 5)],
    ]


def test_alignment_stops_at_unrelated_words_and_rejects_low_similarity():
    source = list(range(200))
    text = source[:60] + [-1] * 30 + source[90:]
    passages = align_chain(text, source, [(5, 5), (120, 120)], 50, 0.8)
    assert [(passage.start, passage.end) for passage in passages] == [
        (0, 60),
        (90, 200),
    ]
    dissimilar_text = [-1 if n > 20 and n % 3 == 0 else n for n in source]
    assert align_chain(dissimilar_text, source, [(5, 5)], 50, 0.8) == []
