"""Documents made up for the tests: copies, near copies, shared passages, and odd rows."""

import random

SCHEMA = "doc_id long, text string, node string, kept string, chunk int"
_random = random.Random(4)
_WORDS = ["".join(_random.choices("abcdeéñü", k=_random.randint(2, 8))) for _ in range(600)]


def words(n, draw=_random):
    return draw.choices(_WORDS, k=n)


def documents():
    """Rows of SCHEMA, the same at each call; the last columns have names that operators use themselves."""
    _random.seed(5)
    passage, base = words(60), words(150)
    texts = [" ".join(words(_random.randint(40, 120))) for _ in range(30)]
    texts += [" ".join(words(20) + passage + words(30)), "\n".join(words(9) + passage), " ".join(passage)]
    texts += [" ".join(base), " ".join(base), " ".join([*base[:70], "changed", *base[71:]]), " ".join(base[:100]).upper()]
    texts += [None, None, "", " \n\t ", "word", "word", "two words", "a" * 900, "ab" * 700, "echo " * 200, "é" * 500]
    texts += [" ".join(words(3000)), "tabs\tand  two   spaces \n\n lines  x <|endoftext|> it's 12,5 % ΑΣ Σ é"]
    rows = [(n, text, "x", None, n) for n, text in enumerate(texts)]
    return rows + [rows[3], (None, "a row without a key " + texts[5], None, None, None)]


def texts():
    return [row[1] or "" for row in documents()]
