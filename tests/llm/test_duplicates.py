import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import remove_repeated_text
from marquee.llm import repeated_substrings
from marquee.llm.near_duplicates import connected, near_duplicate_groups
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.llm.repeated_substrings import remove_repeated_substrings, repeated_starts, suffix_array
from marquee.llm.shared_keys import bucket_bits
from marquee.llm.texts import in_chunks

from .rows import SCHEMA, documents, texts, words


def without_repeats(sequences, length):
    """By brute force: which places of each sequence lie in a window that occurs twice."""
    windows = Counter(s[i : i + length] for s in sequences for i in range(len(s) - length + 1))
    marked = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if windows[s[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        marked.append(gone)
    return marked


def test_suffixes_are_sorted_and_repeats_found():
    draw = random.Random(2)
    for _ in range(200):
        text = bytes(draw.choices(b"abcz"[: draw.randint(1, 4)], k=draw.randint(1, 60)))
        assert suffix_array(text, 60, np.arange(len(text))).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        parts = [bytes(draw.choices(b"ab", k=draw.randint(0, 12))) for _ in range(4)]
        count = Counter(p[i : i + 4] for p in parts for i in range(len(p) - 3))
        want = [i + 4 <= len(p) and count[p[i : i + 4]] > 1 for p in parts for i in range(len(p) + 1)]
        assert repeated_starts(parts, 4).tolist() == want


@pytest.mark.parametrize("length, chunk_bytes, most_chunks", [(400, 4 << 20, 16), (90, 3000, 16), (90, 3000, 2)])
def test_repeated_substrings_go(spark, monkeypatch, length, chunk_bytes, most_chunks):
    monkeypatch.setattr(repeated_substrings, "MOST_CHUNKS", most_chunks)
    got = remove_repeated_substrings(spark.createDataFrame(documents(), SCHEMA), length, chunk_bytes=chunk_bytes).collect()
    rows, data = documents(), [t.encode() for t in texts()]
    want = []
    for row, text, gone in zip(rows, data, without_repeats(data, length), strict=True):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want.append((row[0], len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(want)


def test_a_common_line_is_compared_in_many_tasks(spark):
    draw = random.Random(7)
    line = "".join(draw.choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(n, " ".join([*words(40, draw), line, *words(40, draw)])) for n in range(300)], "doc_id long, text string")
    chunks = in_chunks(docs, "doc_id", "text", 4000).groupBy("chunk")
    sent = repeated_substrings._to_compare(chunks, 200, bucket_bits(docs)).where("bucket >= 0")
    sizes = [r.size for r in sent.selectExpr("bucket", "length(groups) + length(marks) AS size").groupBy("bucket").sum("size").toDF("bucket", "size").collect()]
    assert max(sizes) < 0.2 * sum(sizes)


def test_repeated_text_of_over_50_words_goes_however_short(spark):
    draw = random.Random(6)
    own = [" ".join(words(60, draw)) for _ in range(8)]
    # Passages made up for the test: over 50 words in 306 and in 101 bytes, 50 words, and 450 bytes without a blank.
    long, short = " ".join(draw.choices(["maple", "cedar", "birch"], k=51)), " ".join(draw.choices("abcdefgh", k=51))
    fifty, unbroken = " ".join(draw.choices(["river", "ocean"], k=50)), "".join(draw.choices("uvwxyz", k=450))
    parts = [long, short, fifty, unbroken] * 2
    docs = spark.createDataFrame([(i, f"{own[i]} {i}{i} {part} {i}{i}") for i, part in enumerate(parts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_text(spark, docs, "").collect()}
    for i, part in enumerate(parts):
        assert (part in got[i]) == (part == fifty) and own[i] in got[i]
        assert part == fifty or len(got[i]) <= len(own[i]) + 10


@pytest.mark.parametrize("length", [35, 6])
def test_repeated_passages_go(spark, length):
    got = remove_repeated_passages(spark.createDataFrame(documents(), SCHEMA), length).collect()
    rows, data = documents(), [tuple(t.encode().split()) for t in texts()]
    want = [
        (row[0], len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g))
        for row, w, gone in zip(rows, data, without_repeats(data, length), strict=True)
    ]
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in got) == Counter(want)


def shingles(text, size):
    found = text.encode().lower().split()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    rows = [r for r in documents() if r[0] is not None]
    sets, group = {r[0]: shingles(r[1] or "", 2) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], len(sets[r[0]]), group[r[0]], group[r[0]] == r[0]) for r in rows)


def test_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.group for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicate_groups, remove_repeated_passages, remove_repeated_substrings):
        assert operator(none).count() == 0
