"""Test the trainable operators: URL filter, quality classifier and language model."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowguard.llm import (
    exchange,
    language_model,
    network,
    quality,
    url_filter,
    word_classes,
    word_vectors,
)
from flowguard.llm.corpus import scratch, text_bytes
from flowguard.llm.queries import URL_RULES
from flowguard.llm.sequences import hash_words
from flowguard.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.building import (
    make_docs_df,
    collect_by_id,
    generate_text,
    make_dirty_docs_df,
)

# All URLs are synthetic.
URL_CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/1", "awww.example.com", "/en/1", "example.com/en/"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("a\nb://É.NET/fr/x\ny://z/", "É.net", "/fr/x\ny://z/", "net/fr/"),
    ("http://net/es/" + "x" * 50_000, "net", "/es/" + "x" * 50_000, "net/es/"),
    ("example.com/en/", "", "", None),
    ("://", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name = generate_text(rng.random(), 1)
        number = rng.randrange(10**9)
        allowed_urls = [
            f"https://{name}.example/{generate_text(number, 1)}/",
            f"https://www.{name}.example/?p=2",
        ]
        blocked_urls = [
            f"http://{name}-{name}-x.example/",
            f"http://{name}.example/{number}?a=1&b=2&c=3",
        ]
        rows += [
            (rng.choice(allowed_urls), "allow"),
            (rng.choice(blocked_urls), "block"),
        ]
    return rows


def test_url_rules_take_precedence_and_malformed_urls_are_classified(spark):
    untrained_model = url_filter.train(
        create_local_dataframe(spark, [(None, None)], "url string, verdict string")
    )
    rows = [(n, case[0], "x", "y", "z") for n, case in enumerate(URL_CASES)]
    urls_df = create_local_dataframe(
        spark, rows * 2, "id int, url string, rule string, row string, site string"
    )
    predictions = (
        url_filter.judge(urls_df, untrained_model, URL_RULES).orderBy("id").collect()
    )
    assert [(r.url, r.host, r.path, r.rule) for r in predictions[::2]] == URL_CASES
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert all(row.verdict == verdicts.get(row.rule, "allow") for row in predictions)
    assert {(row.row, row.site, row.block_chance) for row in predictions} == {
        ("y", "z", 0.5)
    }
    assert url_filter.judge(urls_df.limit(0), untrained_model).isEmpty()


def test_url_model_generalizes_to_unseen_hosts(spark):
    train_df = create_local_dataframe(
        spark, make_labelled_urls(1, 300), "url string, verdict string"
    )
    test_df = create_local_dataframe(
        spark, make_labelled_urls(2, 200), "url string, truth string"
    )
    predictions = url_filter.judge(
        test_df, url_filter.train(train_df, trees=3)
    ).collect()
    assert np.mean([row.verdict == row.truth for row in predictions]) > 0.97


def test_url_model_generalizes_to_unseen_suffixes_despite_label_leakage(spark):
    def replace_tld(tld_by_verdict: dict, rows: list) -> list:
        return [
            (url.replace(".example", tld_by_verdict[verdict]), verdict)
            for url, verdict in rows
        ]

    leaky_rows = replace_tld(
        {"allow": ".good", "block": ".bad"}, make_labelled_urls(1, 200)
    )
    leaky_rows += [row for row in leaky_rows if row[1] == "block"] * 4
    test_rows = replace_tld(
        {"allow": ".new", "block": ".new"}, make_labelled_urls(2, 100)
    )
    model = url_filter.train(
        create_local_dataframe(spark, leaky_rows, "url string, verdict string"), trees=4
    )
    predictions_df = url_filter.judge(
        create_local_dataframe(spark, test_rows, "url string, truth string"), model
    )
    assert np.mean([row.verdict == row.truth for row in predictions_df.collect()]) > 0.9


def test_url_features_match_brute_force_with_suffix_shuffle_join(spark, monkeypatch):
    def parse_url(url: str) -> tuple[str, str]:
        match = re.search("://([^/?#]*)([^?#]*)", url)
        return (brute_force.lowercase_ascii(match[1]), match[2]) if match else ("", "")

    def extract_suffixes(url: str) -> list:
        host, path = parse_url(url)
        labels = host.split(".")
        filename = path.rpartition("/")[2]
        section = labels[-1] + "/".join(path.split("/")[:2])
        extension = filename.rpartition(".")[2] if "." in filename else ""
        return list(
            enumerate([labels[-1], ".".join(labels[-2:]), host, section, extension])
        )

    def compute_expected_features(url: str) -> list[float]:
        (host, path), url_length = parse_url(url), max(len(url), 1)
        query = url.partition("#")[0].partition("?")[2]
        counts = len(url), len(host), host.count("."), host.count("-")
        log_counts = [
            8 * math.log2(1 + n) for n in (*counts, len(re.findall("/[^/]", path)))
        ]
        entropy = -sum(
            n / url_length * math.log2(n / url_length) for n in Counter(url).values()
        )
        char_features = 32 * len(re.findall("[0-9]", url)) / url_length, 8 * entropy
        log_param_count = 8 * math.log2(1 + len(re.findall("[^&]+", query)))
        odds = (
            (2 + 0.75 * label_counts[s, "block"]) / (2 + 1.5 * label_counts[s, "allow"])
            for s in extract_suffixes(url)
        )
        return [
            *log_counts,
            *char_features,
            log_param_count,
            *(2 * math.log2(ratio) for ratio in odds),
        ]

    monkeypatch.setattr("flowguard.operators.lookup.MAX_BROADCAST_BYTES", 1_000)
    rows = make_labelled_urls(3, 60)
    rows += rows[1::2]
    label_counts = Counter(
        (suffix, verdict) for url, verdict in rows for suffix in extract_suffixes(url)
    )
    model = url_filter.train(
        create_local_dataframe(spark, rows, "url string, verdict string"), trees=0
    )
    test_rows = [
        (url,) for url, *_ in [*rows[:20], *make_labelled_urls(4, 10), *URL_CASES]
    ]
    feature_rows = url_filter.features(
        create_local_dataframe(spark, test_rows, "url string"), model
    ).collect()
    assert len(feature_rows) == len(test_rows)
    for row, *features in feature_rows:
        for actual, expected in zip(
            features, compute_expected_features(row.url or ""), strict=True
        ):
            assert actual in (int(expected - 1e-9), int(expected + 1e-9))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = network.fit_network(points[:1_000], labels[:1_000])
    assert np.mean((model.probabilities(points[1_000:]) > 0.5) == labels[1_000:]) > 0.95


def test_quality_model_trains_on_bounded_sample_and_scores_edge_cases(spark, odd_docs):
    def corrupt_text(text: str, variant: int) -> str:
        corrupted_texts = [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            f"{text[:6]}x " * 80,
        ]
        return corrupted_texts[variant % 3]

    docs = {n: generate_text(n, 30 + n % 70) for n in range(100, 500)}
    docs |= {n: corrupt_text(docs[n], n) for n in docs if n % 4 == 0}
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(100, 400)),
        (None, 1),
        (401, None),
        (9_999, 0),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, label int")
    model = quality.train(make_docs_df(spark, docs), labels_df, max_examples=250)
    scores = collect_by_id(quality.score(make_docs_df(spark, docs), model), "score")
    assert (
        np.mean([(scores[n][0] >= 0.3) == (n % 4 > 0) for n in range(400, 500)]) >= 0.98
    )

    dirty_df = make_dirty_docs_df(spark, odd_docs, "score")
    rows = quality.score(dirty_df, model).collect()
    assert len(rows) == len(odd_docs) + 3 and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert quality.filter_by_score(dirty_df, model).columns == dirty_df.columns


@pytest.mark.parametrize(("broadcast_words", "waves"), [(10**6, 1), (50, 2)])
def test_pooled_word_vectors_match_brute_force_for_each_lookup_strategy(
    spark, odd_docs, monkeypatch, broadcast_words, waves
):
    def tokenize(text: str | None) -> list[bytes]:
        return (text or "").encode().split()

    context_vectors = defaultdict(lambda: np.zeros(word_vectors.DIMENSIONS))
    for words in map(tokenize, odd_docs.values()):
        for i, (positive_dim, negative_dim) in enumerate(
            zip(*word_vectors.get_index_positions(hash_words(words)))
        ):
            for neighbour in words[max(i - 1, 0) : i] + words[i + 1 : i + 2]:
                context_vectors[neighbour][[positive_dim, negative_dim]] += 1, -1
    quantized_vectors = {
        w: np.rint(v * (127 / max(np.linalg.norm(v), 1)))
        for w, v in context_vectors.items()
    }

    monkeypatch.setattr(word_vectors, "SHARD_TEXT_BYTES", 100_000)
    vectors = word_vectors.fit_word_vectors(
        make_docs_df(spark, odd_docs).select(text_bytes()), broadcast_words
    )
    docs = odd_docs | {98: "unheard one", 99: f"{odd_docs[14]} " * 18}
    texts_df = make_docs_df(spark, docs).select(
        text_bytes("doc_id").alias("key"), text_bytes()
    )
    callbacks = lambda text, hashes: np.array([len(text)]), lambda keys, sums, _: (
        keys,
        list(sums),
    )
    with scratch(spark, "sums") as materialize:
        schema = "key binary, sums array<bigint>"
        actual = dict(
            word_vectors.pool_word_vectors(
                texts_df, vectors, *callbacks, schema, materialize, waves
            ).collect()
        )

    assert vectors.shards > 2 and len(vectors.frequent_words) <= broadcast_words
    for doc_id, text in docs.items():
        weighted_vectors = (
            n * quantized_vectors.get(word, 0)
            for word, n in Counter(tokenize(text)).items()
        )
        assert (
            actual[b"%d" % doc_id]
            == sum(weighted_vectors, np.zeros(word_vectors.DIMENSIONS)).tolist()
        )


def test_document_with_conflicting_labels_counts_once_per_class(spark, no_docs):
    docs_df = make_docs_df(spark, {1: generate_text(1, 30)})
    labels_df = create_local_dataframe(
        spark, [(1, 0), (1, 1), (1, 1)], "doc_id bigint, label int"
    )
    model = quality.train(docs_df, labels_df)
    assert quality.score(docs_df, model, waves=1).first().score == pytest.approx(
        0.5, abs=0.05
    )
    assert quality.score(no_docs, quality.train(no_docs, labels_df), waves=1).isEmpty()


def test_repetition_feature_is_zero_for_long_text_of_distinct_words():
    def compute_repetition(text: bytes) -> float:
        stats = quality._compute_text_stats(text, np.sort(hash_words(text.split())))
        return quality._features(np.zeros((1, word_vectors.DIMENSIONS)), stats[None])[
            0, -2
        ]

    text = b" ".join(b"w%d" % i for i in range(100_000))
    assert compute_repetition(text) == 0 and compute_repetition(
        text + b" " + text
    ) == pytest.approx(math.log(2) / 2)


def test_exchange_sweep_clusters_words_with_same_context():
    context_a = [0, 9, 0, 0, 9, 0]
    context_b = [0, 0, 9, 0, 0, 9]
    context_counts = np.array([[9, 0, 0, 9, 0, 0], *[context_a] * 3, *[context_b] * 3])
    classes = exchange.run_exchange_sweep(
        context_counts, np.array([0, 1, 2, 1, 2, 1, 2])
    ).tolist()
    assert classes in ([0, 1, 1, 1, 2, 2, 2], [0, 2, 2, 2, 1, 1, 1])


def test_batch_class_assignment_matches_single_word_sweep():
    rng = np.random.default_rng(0)
    context_counts = rng.poisson(1.5, (60, 10))
    classes = np.array([0, *rng.integers(1, 5, 59)])
    totals = exchange.sum_by_class(context_counts, classes)
    for word_id, best_class in enumerate(
        exchange.find_best_classes(context_counts[1:], classes[1:], totals), 1
    ):
        single_word = context_counts[[0, word_id]], classes[[0, word_id]]
        assert (
            best_class
            == exchange.run_exchange_sweep(
                *single_word, totals - exchange.sum_by_class(*single_word)
            )[1]
        )


def make_class_lookup(model: language_model.ClassModel):
    rare_word_units = {
        row.word: row.unit for row in model.rare_words.filter("unit >= 0").collect()
    }

    def get_classes(text: bytes) -> np.ndarray:
        units, _, positions, rare_words = model.lexicon.read(text)
        units[positions] = [
            rare_word_units.get(word, unit)
            for word, unit in zip(rare_words, units[positions])
        ]
        return model.classes[units]

    return get_classes


def test_many_words_with_same_suffix_are_clustered_by_context(spark, monkeypatch):
    # Two groups of synthetic words that can only be distinguished by their context.
    templates = ["the {} sleeps", "we {} it"]
    lines = [templates[n % 2].format(f"w{n}xx") for n in range(6_000)]
    docs = {n: " ".join(lines[n::100] * 2) for n in range(100)}
    swapped_docs = {n: templates[n % 2].format(f"w{n + 1}xx") for n in range(990, 998)}
    test_df = make_docs_df(
        spark, swapped_docs | {-n: lines[n + 2] for n in swapped_docs}
    )
    monkeypatch.setattr(word_classes, "SHARD_WORDS", 2_500)
    model = language_model.train(
        make_docs_df(spark, docs), n_classes=12, sweeps=1, broadcast_words=10
    )
    scores = collect_by_id(language_model.score(test_df, model), "score")
    assert all(scores[-n][0] > scores[n][0] + 2 for n in swapped_docs)
    get_classes = make_class_lookup(model)
    classes_by_group = [
        {get_classes(line.encode())[1] for line in lines[group::2]} for group in (0, 1)
    ]
    assert classes_by_group[0].isdisjoint(classes_by_group[1])


def test_language_model_counts_all_words_and_probabilities_sum_to_one(spark, odd_docs):
    train_docs = {doc_id: text for doc_id, text in odd_docs.items() if doc_id % 3}
    model = language_model.train(
        make_docs_df(spark, train_docs), n_classes=6, sweeps=1, broadcast_words=100
    )
    scored_df = language_model.score(
        make_dirty_docs_df(spark, odd_docs, "score", "word"), model
    )
    rows = collect_by_id(
        scored_df, "n_tokens", "n_known", "base_score", "score", "perplexity"
    )
    for doc_id, expected in brute_force.compute_unigram_scores(
        odd_docs, train_docs
    ).items():
        assert rows[doc_id][:3] == pytest.approx(expected)
    counts = dict(model.vocabulary.collect())
    lexicon = model.lexicon
    assert len(lexicon.numbers) <= 101 < len(counts)
    get_classes = make_class_lookup(model)

    class_ids = get_classes(odd_docs[20].encode())
    words = [*odd_docs[20].encode().lower().split(), b""]
    log_probs = model.log_steps[[0, *class_ids[:-1]], class_ids] + np.log10(
        [counts.get(w, 1) for w in words]
    )
    assert rows[20][3:] == pytest.approx((log_probs.sum(), 10 ** -log_probs.mean()))

    class_sequences = [
        get_classes((text or "").encode()) for text in train_docs.values()
    ]
    bigrams = np.zeros((6, 6))
    for sequence in class_sequences:
        np.add.at(bigrams, ([0, *sequence[:-1]], sequence), 1)
    suffix_classes = model.classes[1 : 1 + language_model.NUM_SUFFIX_BUCKETS]
    class_counts = bigrams.sum(axis=0) + np.bincount(suffix_classes, minlength=6)
    smoothed = bigrams + language_model.SMOOTHING * class_counts / class_counts.sum()
    transition_probs = (smoothed / smoothed.sum(axis=1)[:, None])[
        [0, *class_ids[:-1]], class_ids
    ]
    emission_probs = (
        np.array([counts.get(word, 1) for word in words]) / class_counts[class_ids]
    )
    assert rows[20][3] == pytest.approx(
        np.log10(transition_probs * emission_probs).sum()
    )

    in_vocab_counts = np.bincount(
        [get_classes(word)[0] for word in counts], list(counts.values()), 6
    )
    oov_counts = np.bincount(
        model.classes[1 : 1 + language_model.NUM_SUFFIX_BUCKETS], minlength=6
    )
    assert 10**model.log_steps @ (in_vocab_counts + oov_counts) == pytest.approx(
        np.ones(6)
    )


def test_long_frequent_word_is_broadcast_instead_of_joined(spark):
    counts = {b"u" * 200: 1_000, b"v" * 100_000: 60, b"the": 900, b"of": 50, b"rare": 2}
    vocab_df = create_local_dataframe(
        spark, counts.items(), "word binary, count bigint"
    )
    is_frequent, *totals = language_model._build_frequent_word_filter(vocab_df, limit=6)
    assert {row["count"] for row in vocab_df.filter(is_frequent).collect()} == {
        1_000,
        900,
        50,
    }
    assert totals == [sum(counts.values()), len(counts)]


def test_language_model_trained_on_empty_corpus_can_score(spark, no_docs):
    model = language_model.train(no_docs)
    (row,) = language_model.score(
        make_docs_df(spark, {1: "two words"}), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert language_model.score(no_docs, model).isEmpty()
