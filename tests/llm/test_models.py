import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import language_model
from marquee.llm.decontamination import _item_windows, _telling_windows, find_benchmark_items
from marquee.llm.gated_network import HIDDEN, GatedNetwork
from marquee.llm.language import fit_languages, predict_languages
from marquee.llm.language_model import score_documents
from marquee.llm.quality import fit_quality, quality_verdicts
from marquee.llm.texts import keyed_bytes

from .rows import SCHEMA, documents, words


def test_changed_numbers_and_names_are_still_found(spark):
    item = "A train leaves for Berlin with 40 people and each of them pays 12 euros so how much does Berlin get"
    changed = item.replace("Berlin", "Madrid").replace("40", "55").replace("12", "9")
    uneven = item.replace("for Berlin with 40 people and each of them pays 12", "for Berlin with 40 people and each of them pays 40")
    docs = [(1, f"before it. {item} after"), (2, changed), (3, " ".join(words(80))), (4, None), (5, ""), (None, item), (6, uneven)]
    benchmark = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, most_hashes=5)
    shares = {(r.doc_id, r.item_id): r.share for r in got.collect()}
    assert shares.keys() == {(1, 10), (2, 10), (None, 10), (6, 10)}
    assert {r.item_words for r in got.collect()} == {len(item.split())}
    assert shares[2, 10] == 1 and shares[6, 10] < 1
    assert find_benchmark_items(spark.createDataFrame([], SCHEMA), benchmark).count() == 0


def test_short_items_and_items_of_slots_are_found(spark):
    items = ["What is the capital of France?", "2 4 8 16 32 64 128 256 512 1024", "How Many People Live In The Great Old City Of Rome", "Paris or Rome"]
    docs = [(n, f"{' '.join(words(9))} Q: {item} {' '.join(words(9))}") for n, item in enumerate(items)] + [(8, "3 5 9 17 33 65 129 257 513 1025"), (9, "what is the")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in got) == [(n, n, 1.0) for n in range(4)]


def test_a_prompt_shared_by_all_items_joins_no_texts(spark):
    draw = random.Random(12)
    prompt = "Read the text below and then choose the best of the four answers"
    items = [(n, f"{prompt} {' '.join(words(20, draw))}") for n in range(60)]
    docs = [(n, f"{' '.join(words(5, draw))} {prompt} {' '.join(words(30, draw))}") for n in range(100, 160)]
    docs += [(n, f"{' '.join(words(5, draw))}. {items[n][1]}") for n in range(5)] + [(200, " ".join([*words(5000, draw), ".", items[7][1]])), (0, None)]
    # Repeated rows of an item change nothing.
    benchmark = spark.createDataFrame(items + items[:3] * 3, "item_id long, text string")
    table = spark.createDataFrame(docs + docs[-4:], "doc_id long, text string").withColumn("hash", F.lit("x")).withColumn("item_id", F.lit(1))
    got = find_benchmark_items(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in got) == [*((n, n, 1.0) for n in range(5)), (200, 7, 1.0)]

    windows = _item_windows(keyed_bytes(benchmark, "item_id", "text"), 8).withColumnsRenamed({"doc_id": "item_id", "at": "item_at"}).distinct()
    telling = _telling_windows(windows, windows.groupBy("item_id").agg(F.count("*").alias("item_windows")), 0.5)
    assert telling.groupBy("hash").count().where("count > 1").count() == 0
    assert telling.select("item_id").distinct().count() == 60


def test_junk_is_rejected_and_clean_text_kept(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for n in range(400):
        text = words(draw.randint(60, 150), draw)
        if n % 8 == 0:
            # Corrupted on purpose, as scraped tables are.
            text = [w for word in text for w in (word, "|")]
        rows.append((n, " ".join(text), None, None, None))
        labels.append((n, int(n % 8 > 0)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int").where("doc_id < 200")
    verdicts = {r.doc_id: r for r in quality_verdicts(docs, fit_quality(docs, known)).collect()}
    assert all(not verdicts[n].kept for n in range(200, 400, 8))
    assert sum(verdicts[n].kept for n in range(400) if n % 8) > 0.97 * 350
    odd = spark.createDataFrame(documents(), SCHEMA)
    unlabelled = fit_quality(odd, known.where("false"))
    assert quality_verdicts(odd, unlabelled).where("kept AND n_words < 50").count() == 0


def test_counts_of_a_text(spark):
    text = "a b c a b c\nx # y\n\nx # y\n" + "é " * 3
    (row,) = quality_verdicts(spark.createDataFrame([(1, text)], "doc_id long, text string"), fit_quality(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int"))).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (15, 15, 2, 1, 12)


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(n, " ".join("".join(draw.choices(letters, k=5)) for _ in range(40)), lang) for n in range(120) for lang, letters in [("xx", "aeioklmn"), ("yy", "üörstzch")]]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy"), (902, "kamelo", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 <> 2").select("text", "lang"))
    got = predict_languages(docs, model).join(docs.select("doc_id", "text", "lang").distinct(), "doc_id").where("doc_id % 4 = 2 AND doc_id < 900")
    assert got.where("lang_pred = lang").count() == got.count() / 2
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs.where("doc_id >= 900"), model).collect()}
    assert found[900] == found[901] == ("und", 0.0) and found[902][0] == "xx"
    assert fit_languages(docs.where("false").select("text", "lang")) is None


def test_rare_languages_are_learned_among_many(spark):
    draw = random.Random(8)
    rows = []
    for n in range(230):
        own = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(1000 * n + k, " ".join(draw.choices(own, k=60)), f"l{n:03}") for k in range(2 if n > 200 else 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predict_languages(docs, fit_languages(docs.select("text", "lang"))).join(docs, "doc_id")
    assert got.where("lang_pred <> lang").count() == 0


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    network = GatedNetwork({k: w.astype(float) for k, w in GatedNetwork.new(np.ones(7) / 7).weights.items()})
    window, state = draw.integers(0, 7, (9, 3)), draw.normal(size=(3, HIDDEN))

    def loss(weights):
        scores = GatedNetwork(weights)._run(state, window[:-1]).reshape(-1, HIDDEN) @ weights["write"] + weights["usual"]
        return np.mean(np.log(np.exp(scores).sum(1)) - scores[np.arange(len(scores)), window[1:].ravel()])

    for name, gradient in network.gradients(state, window)[0].items():
        step = draw.normal(size=gradient.shape)
        ends = [loss(network.weights | {name: network.weights[name] + sign * 1e-2 * step}) for sign in (1, -1)]
        assert abs((ends[0] - ends[1]) / 2e-2 - (gradient * step).sum()) < 1e-3


def test_gradients_reach_the_members_of_classes():
    draw = np.random.default_rng(2)
    network = GatedNetwork({k: w.astype(float) for k, w in GatedNetwork.new(np.ones(3) / 9, np.ones(100) / 150).weights.items()})
    window, state = draw.integers(0, 103, (9, 3)), draw.normal(size=(3, HIDDEN))
    for name in GatedNetwork.SHAPES:
        step = draw.normal(size=network.weights[name].shape)
        ends = []
        for sign in (1, -1):
            moved = GatedNetwork(network.weights | {name: network.weights[name] + sign * 1e-3 * step})
            ends.append(-np.mean(next_word_logs(moved, moved._run(state, window[:-1]).reshape(-1, HIDDEN))[np.arange(24), window[1:].ravel()]))
        gradient = network.gradients(state, window)[0][name]
        assert abs((ends[0] - ends[1]) / 2e-3 - (gradient * step).sum()) < 1e-3


def test_training_takes_adam_steps():
    draw = np.random.default_rng(4)
    network = GatedNetwork.new(np.ones(3) / 9, np.ones(100) / 150)
    sequence = np.append(draw.integers(1, 103, 47), 0).astype(np.uint16)
    weights = {name: w.astype(float) for name, w in network.weights.items()}
    mean, square, state = dict.fromkeys(weights, 0), dict.fromkeys(weights, 0), np.zeros((1, HIDDEN), np.float32)
    tokens = np.append(np.uint16(0), sequence)[:, None]
    for n, start in enumerate((0, 24), 1):
        now = GatedNetwork({name: w.astype(np.float32) for name, w in weights.items()})
        found, state = now.gradients(state, tokens[start : start + 25])
        for name, gradient in found.items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            rate = 0.01 * (1 - 0.45 * n) * np.sqrt(1 - 0.99**n) / (1 - 0.9**n)
            weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
    trained = network.trained([sequence], 0.01, lanes=1)
    assert all(np.allclose(trained.weights[name], w, atol=1e-4) for name, w in weights.items())


def next_word_logs(network, states):
    """Log probability of every token after each state, worked out class by class."""
    weights, logs = network.weights, []
    classes = states @ weights["write"] + weights["usual"]
    classes -= np.log(np.exp(classes).sum(1, keepdims=True))
    for group, often in enumerate(weights["often"]):
        members = states @ weights["name"][group] + often
        logs.append(classes[:, [network.single + group]] + members - np.log(np.exp(members).sum(1, keepdims=True)))
    return np.concatenate([classes[:, : network.single], *logs], axis=1)[:, : len(weights["read"])]


def test_probabilities_of_all_next_words_sum_to_one():
    counts = {n: 3 + 400 // (n + 1) for n in range(300)}
    known = sorted(((h, c) for h, c in counts.items() if c > 5), key=lambda w: -w[1])
    bands = {}
    for band, count in zip(language_model._band(np.array(list(counts.values()))).tolist(), counts.values(), strict=True):
        bands[band] = (bands.get(band, (0, 0))[0] + 1, bands.get(band, (0, 0))[1] + count)
    vocabulary = language_model.Vocabulary.of(bands, known, ends=20)
    # One more word, that no training text has.
    hashes, found = np.arange(301, dtype=np.uint64), np.array([*counts.values(), 0])
    tokens, inside, _ = vocabulary.look_up(hashes, found)
    network, start = vocabulary.network(), [2, 150, 7]
    before = [int(tokens[n]) for n in start]
    whole = [network.log_likelihoods([np.array([*before, t], np.uint16)])[0] for t in [0, *tokens.tolist()]]
    given = network.log_likelihoods([np.array(before, np.uint16)])[0]
    assert abs(sum(np.exp(np.array(whole) - given) * 10 ** np.append(0, inside)) - 1) < 1e-3


def test_word_order_is_learned(spark):
    draw = random.Random(6)
    follow = {n: draw.sample(range(200), 4) for n in range(200)}
    rows = []
    for n in range(4000):
        text = [draw.randrange(200)]
        while len(text) < 100:
            text.append(draw.choice(follow[text[-1]]))
        rows.append((n, " ".join(f"w{w}" for w in text), n % 5 == 1))
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    base, score = scored.agg(F.sum("base_score") / F.sum("n_tokens"), F.sum("score") / F.sum("n_tokens")).first()
    assert score > base + 0.5


def test_sequences_score_alike_alone_and_side_by_side():
    draw = np.random.default_rng(1)
    network = GatedNetwork.new(np.ones(9) / 9)
    sequences = [np.append(draw.integers(1, 9, n), 0).astype(np.uint8) for n in (0, 1, 5, 70, 33)]
    alone = [network.log_likelihoods([s])[0] for s in sequences]
    assert np.allclose(network.log_likelihoods(sequences, lanes=2), alone, atol=1e-3)


def test_long_sequences_are_learned_to_their_end():
    network = GatedNetwork.new(np.ones(9) / 9)
    ending = np.full(6000, 7, np.uint8)
    sequences = [np.concatenate([np.full(3000, 4, np.uint8), ending, [0]]).astype(np.uint8), *[np.array([3, 3, 0], np.uint8)] * 200]
    assert network.trained(sequences, 0.01, lanes=4).log_likelihoods([ending])[0] > 0.5 * network.log_likelihoods([ending])[0]
    assert np.array_equal(network.trained([], 0.01).flat(), network.flat())


def test_all_training_documents_are_learned_and_copies_spread(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    rows = [(n, n % 5 == 1, 4, np.array([2, 3, 4, 0], np.uint16).tobytes()) for n in range(500)]
    dealt, shards = language_model._in_shards(spark.createDataFrame(rows, "doc_id long, held_out boolean, n_tokens long, tokens binary"))
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert sum(sizes) == 400 and len(sizes) == shards == 17 and max(sizes) < 60


def test_base_scores_follow_from_counts(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False)))
    tokens = [((r[0], r[0] is not None and r[0] % 5 == 1), [*(r[1] or "").encode().lower().split(), None]) for r in rows]
    counts = Counter(t for (_, held), text in tokens if not held for t in text)
    every = sum(counts.values())
    want = Counter((*key, len(text), sum(counts[t] > 0 for t in text), every, round(sum(math.log10((counts[t] + 0.5) / (every + 0.5 * (len(counts) + 1))) for t in text), 6)) for key, text in tokens)
    got = score_documents(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert score_documents(docs.where("false")).count() == 0
