"""Test the keyword matching and graph queries against brute-force implementations."""

import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, count
from random import Random

import pytest

from tests.brute_force import smallest_connected, within_edit_distance
from tests.builders import at, row_multiset, entries, make_event, make_df, write_tables
from tests.comparison import fetch_sql_rows
from tests.shuffle_files import measure_shuffle_bytes
from viewlens.keywords import queries
from viewlens.search import look_alikes, suggestions
from viewlens.search.queries import similar_searchers
from viewlens.sources import tables

LETTERS = "aộ\U0001f3ac"


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.fixture(scope="module")
def typo_dir(tmp_path_factory):
    """Write synthetic titles and typos over a three-letter alphabet, spanning each length limit."""
    rng = Random(6)
    lengths = [*range(3, 13)] * 4 + [62, 63, 64, 65, 66, 67, 300]
    titles = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    keywords = [add_typos(rng, title, n % 4) for title in titles for n in range(16)]
    rng.shuffle(keywords)
    events = [
        make_event(f"u{n // 3}", keyword, time=at(n))
        for n, keyword in enumerate(keywords)
    ]
    keyword_map = entries(*[(title, rng.choice("XYZ")) for title in titles])
    return write_tables(
        tmp_path_factory.mktemp("typos"),
        search_log=events,
        keyword_category=keyword_map,
    )


@pytest.fixture(params=["typo", "awkward", "sample"])
def keyword_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_fuzzy_labels_match_brute_force(spark, keyword_dir):
    labels = dict(fetch_sql_rows("SELECT * FROM folded_labels", keyword_dir))
    expected = []
    for keyword, submits in fetch_sql_rows("SELECT * FROM folded_counts", keyword_dir):
        if len(keyword) >= 6 and keyword not in labels:
            candidates = [
                label for label in labels if within_edit_distance(keyword, label, 2)
            ]
            if candidates:
                distance, label = min(
                    (2 - within_edit_distance(keyword, text, 1), text)
                    for text in candidates
                )
                expected.append((keyword, label, labels[label], distance, submits))
    assert expected
    assert row_multiset(
        queries.keyword_fuzzy_labels(spark, keyword_dir)
    ) == row_multiset(expected)


def strip_accents(text):
    letters = [
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    ]
    return " ".join("".join(letters).replace("đ", "d").split())


@cache
def titles_meant(folder):
    """Map normalized keywords to (title, genre, match method, submits) by checking every label."""
    labels = dict(fetch_sql_rows("SELECT * FROM folded_labels", folder))
    unaccented_labels = {label: strip_accents(label) for label in labels}
    matches = {}
    for keyword, submits in fetch_sql_rows("SELECT * FROM folded_counts", folder):
        unaccented = strip_accents(keyword)
        fuzzy_matches = [
            label
            for label in labels
            if len(keyword) >= 6 and within_edit_distance(keyword, label, 2)
        ]
        candidates_by_method = {
            "same": [(0, label) for label in labels if label == keyword],
            "accents": [
                (0, label)
                for label in labels
                if unaccented and unaccented_labels[label] == unaccented
            ],
            "typo": [
                (not within_edit_distance(keyword, label, 1), label)
                for label in fuzzy_matches
            ],
            "phrase": [
                (-len(label), label)
                for label in labels
                if f" {label} " in f" {keyword} "
            ],
        }
        if method := next(filter(candidates_by_method.get, candidates_by_method), None):
            _, title = min(candidates_by_method[method])
            matches[keyword] = title, labels[title], method, submits
    return matches


def test_title_matching_uses_first_successful_method(spark, keyword_dir):
    expected = [
        (keyword, *match) for keyword, match in titles_meant(keyword_dir).items()
    ]
    assert row_multiset(
        queries.keyword_title_matches(spark, keyword_dir)
    ) == row_multiset(expected)


def test_trend_by_title_aggregates_spelling_variants(spark, data_dir):
    matches = titles_meant(data_dir)
    counts = defaultdict(lambda: defaultdict(Counter))
    sql = "SELECT user_id, period, folded FROM submitted WHERE user_id IS NOT NULL"
    for user, period, keyword in fetch_sql_rows(sql, data_dir):
        if period and keyword in matches:
            counts[user][period][matches[keyword][:2]] += 1
    expected = [
        (user, *max(sorted(june), key=june.get), *max(sorted(july), key=july.get))
        for user, periods in counts.items()
        if (june := periods["June"]) and (july := periods["July"])
    ]
    trends = queries.search_trend_by_title(spark, data_dir)
    assert expected
    assert row_multiset(trends.drop("Trending_type", "Previous")) == row_multiset(
        expected
    )


def test_label_suspects_flags_only_the_mislabelled_title(spark, tmp_path):
    titles_by_genre = {
        genre: [f"{genre} {n}" for n in range(8)]
        for genre in ("Drama", "Quiz", "Sport")
    }
    events = [
        make_event(f"{genre} fan {n}", title)
        for genre, titles in titles_by_genre.items()
        for n in range(12)
        for title in titles
    ]
    events += [
        make_event(user, row["keyword"])
        for user in ("shared account", None)
        for row in events
    ]
    genres = {
        title: genre for genre, titles in titles_by_genre.items() for title in titles
    }
    keyword_map = entries(*(genres | {"Quiz 3": "Sport"}).items())
    folder = write_tables(tmp_path, search_log=events, keyword_category=keyword_map)
    suspects = queries.keyword_label_suspects(spark, folder).select(
        "keyword", "suggested_genre"
    )
    assert row_multiset(suspects) == row_multiset([("Quiz 3", "Quiz")])


def test_typo_clusters_are_connected_components_of_single_edits(spark, keyword_dir):
    submits = dict(
        fetch_sql_rows(
            "SELECT * FROM folded_counts WHERE length(keyword) >= 8", keyword_dir
        )
    )
    cluster_ids = smallest_connected(
        p for p in combinations(submits, 2) if within_edit_distance(*p, 1)
    )
    clusters = defaultdict(list)
    for keyword in submits:
        clusters[cluster_ids.get(keyword, keyword)].append(keyword)
    expected = []
    for members in clusters.values():
        head = min(members, key=lambda keyword: (-submits[keyword], keyword))
        total = sum(submits[keyword] for keyword in members)
        expected += [
            (keyword, submits[keyword], head, len(members), total)
            for keyword in members
        ]
    assert row_multiset(
        queries.keyword_typo_clusters(spark, keyword_dir)
    ) == row_multiset(expected)


def test_very_long_keywords_are_clustered_on_full_text(spark, tmp_path):
    text = "".join(Random(9).choices("abcdé", k=10_000))
    keywords = [
        text,
        text,
        text[:-1],
        text[:5_000] + "x" + text[5_001:],
        text + "xy",
        "ab" * 50_000,
    ]
    folder = write_tables(
        tmp_path, search_log=[make_event("u", keyword) for keyword in keywords]
    )
    rows = queries.keyword_typo_clusters(spark, folder).collect()
    head_indices = {
        keywords.index(row.keyword): keywords.index(row.head_keyword) for row in rows
    }
    assert head_indices == {0: 0, 2: 0, 3: 0, 4: 4, 5: 5}


def test_genre_labels_propagate_one_hop_per_iteration(spark, keyword_dir):
    edges = fetch_sql_rows(
        "SELECT from_keyword, to_keyword FROM keyword_moves", keyword_dir
    )
    genres = dict(
        fetch_sql_rows("SELECT * FROM genres WHERE genre IS NOT NULL", keyword_dir)
    )
    expected = []
    for iteration in count(1):
        votes = defaultdict(Counter)
        for keyword, neighbour in edges + [edge[::-1] for edge in edges]:
            if keyword not in genres and neighbour in genres:
                votes[keyword][genres[neighbour]] += 1
        if not votes:
            break
        for keyword, vote_counts in votes.items():
            genres[keyword], support = min(
                vote_counts.items(), key=lambda vote: (-vote[1], vote[0])
            )
            expected.append((keyword, genres[keyword], iteration, support))
    assert expected
    assert row_multiset(
        queries.keyword_genre_propagation(spark, keyword_dir)
    ) == row_multiset(expected)


def test_related_titles_are_independent_of_tile_size(spark, awkward_dir):
    sources = tables.search_log(spark, awkward_dir), tables.keyword_map(
        spark, awkward_dir
    )
    single_tile_rows = row_multiset(suggestions.related_titles(*sources))
    assert single_tile_rows
    assert (
        row_multiset(suggestions.related_titles(*sources, titles_per_tile=3))
        == single_tile_rows
    )


def similar_pairs(rows):
    keyword_sets = defaultdict(set)
    for user, keyword in rows:
        keyword_sets[user].add(keyword)
    jaccard_by_pair = {}
    for a, b in combinations(
        [user for user in keyword_sets if len(keyword_sets[user]) >= 3], 2
    ):
        intersection_size = len(keyword_sets[a] & keyword_sets[b])
        union_size = len(keyword_sets[a]) + len(keyword_sets[b]) - intersection_size
        if 5 * intersection_size >= union_size:
            jaccard_by_pair[a, b] = jaccard_by_pair[b, a] = (
                intersection_size / union_size
            )
    return jaccard_by_pair


def check_pairs_and_get_miss_rate(actual, rows):
    """Validate the reported pairs and return the fraction of matchable users they miss."""
    expected = similar_pairs(rows)
    assert len(set(actual)) == len(actual)
    assert all(expected[user, other] == jaccard for user, other, jaccard in actual)
    match_counts = Counter(row.user_id for row in actual)
    assert max(match_counts.values()) <= 3
    return 1 - len(match_counts) / len({user for user, _ in expected})


def test_similar_searchers_returns_valid_pairs_for_all_matchable_users(spark, data_dir):
    rows = fetch_sql_rows(
        "SELECT user_id, lowered FROM submitted WHERE user_id IS NOT NULL", data_dir
    )
    assert (
        check_pairs_and_get_miss_rate(
            similar_searchers(spark, data_dir).collect(), rows
        )
        == 0
    )


@pytest.mark.parametrize("small_group", [2, look_alikes.SMALL_GROUP])
def test_similar_users_handles_duplicate_sets_hot_keyword_and_large_set(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(look_alikes, "_MEMBERS_PER_SHARE", 50)
    monkeypatch.setattr(look_alikes, "SMALL_GROUP", small_group)
    rng, titles = Random(7), range(2_000)
    rows = {(f"twin{n}", keyword) for n in range(400) for keyword in ("hot", "x", "y")}
    rows |= {("giant", str(title)) for title in titles}
    for n in range(800):
        sampled_titles = rng.choices(
            titles, [1 / (title + 5) for title in titles], k=1 + n % 30
        )
        rows |= {(f"u{n}", str(keyword)) for keyword in ("hot", *sampled_titles)}
    user_keywords = make_df(spark, "user_id string, keyword string", rows)
    actual = look_alikes.similar_users(user_keywords).collect()
    assert check_pairs_and_get_miss_rate(actual, rows) == 0


def test_pair_sharing_only_popular_keywords_is_found_among_duplicate_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(look_alikes, "SMALL_GROUP", 8)
    rows = [(f"twin{n}", f"{n // 2} {word}") for n in range(4_000) for word in "xyz"]
    rows += [
        (user, word)
        for user in "AB"
        for word in ("p", "q", "r", *(user + n for n in "1234"))
    ]
    for popular in "pqr":
        for n in range(40):
            keywords = [popular, f"hot{popular}{n}", f"warm{popular}{n}"]
            rows += [
                (f"{popular}{n}", word) for word in (*keywords, f"own{popular}{n}")
            ]
            rows += [
                (f"passer{popular}{n} {k}", word)
                for k in range(60)
                for word in keywords[1:]
            ]
    actual = look_alikes.similar_users(
        make_df(spark, "user_id string, keyword string", rows)
    )
    assert row_multiset(actual.filter("user_id = 'A'")) == row_multiset(
        [("A", "B", 3 / 11)]
    )


def test_large_groups_are_split_without_reshuffling_members(spark, monkeypatch):
    monkeypatch.setattr(look_alikes, "SMALL_GROUP", 16)
    rng = Random(8)
    rows = [
        (f"u{n}", str(title))
        for n in range(1_000)
        for title in rng.sample(range(400), 20)
    ]
    user_keywords = make_df(spark, "user_id string, keyword string", rows)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: look_alikes.similar_users(user_keywords).collect()
    )
    assert check_pairs_and_get_miss_rate(actual, rows) == 0
    assert shuffle_bytes / len(rows) < 400


def test_similar_users_returns_top_matches_for_large_and_small_sets(spark, monkeypatch):
    monkeypatch.setattr(look_alikes, "GIANT_SET", 12)
    rng = Random(9)
    rows = [
        (f"u{n}", str(k)) for n in range(200) for k in rng.sample(range(90), 1 + n % 25)
    ]
    candidates = defaultdict(list)
    for (user, other), jaccard in similar_pairs(rows).items():
        candidates[user].append((-jaccard, other))
    expected = [
        (user, other, -neg_jaccard)
        for user in candidates
        for neg_jaccard, other in sorted(candidates[user])[:3]
    ]
    actual = look_alikes.similar_users(
        make_df(spark, "user_id string, keyword string", rows)
    )
    assert row_multiset(actual) == row_multiset(expected)
