"""Collocations against counting by hand on small texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm import collocations
from marquee.llm.collocations import find_collocations, read_rows


def by_hand(rows, longest, least, best):
    counts = {}
    for language, text in rows:
        counted = counts.setdefault(language or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counted[()] += len(words)
            counted.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for language, counted in counts.items():
        candidates = {p: a for p, a in counted.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (counted[phrase[:k]] * counted[phrase[k:]]), k, counted[phrase[:k]], counted[phrase[k:]]) for k in range(1, len(phrase))
            )
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            result.append((language, rank, phrase.decode(), -a, left, right, counted[()], -score))
    return sorted(result)


def texts(seed):
    draw = random.Random(seed)
    words = ["The", "new", "york", "été", "of", "stock", "\x1cx", "#", "and"]
    joints = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randint(0, 80)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, " \n "), ("de", "new york " * 400), ("fr", "stock of " * 9)] + [("en", "copied line of text")] * 12


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equal_to_counting_by_hand(spark, longest):
    rows = texts(longest)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS a", "lang AS phrase").repartition(5)
    found = find_collocations(docs, longest=longest, least=10, best=15)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, longest, 10, 15)


def test_full_tables_and_tries_change_nothing(monkeypatch):
    rows = texts(9)
    whole = collocations.PhraseCounter(3, 4)
    monkeypatch.setattr(collocations, "FULL_TABLE", 5)
    small = collocations.PhraseCounter(3, 4)

    def counted(counter, full):
        monkeypatch.setattr(collocations, "FULL_TRIE", full)
        total = Counter()
        runs = [run for language, text in rows for run in counter.add(language or "und", [(text or "").encode()])] + list(counter.rest())
        for run in map(pa.Table.from_batches, ([r] for r in runs)):
            for row in read_rows(run).to_pylist():
                total[row["lang"], row["phrase"]] += row["count"]
        return total, len(runs)

    many, runs = counted(small, 60)
    assert runs > 20
    assert many == counted(whole, 10**6)[0]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
