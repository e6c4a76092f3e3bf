import random
import re
from collections import Counter

from tablescout.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(count):
    """Random words of few letters, so that many are alike, with variants of each."""
    draw, words = random.Random(3), set()
    while len(words) < count:
        word = "".join(draw.choice("abeéÉx") for _ in range(draw.randint(7, 9)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + draw.choice("eéz") + word[at:], word[:at] + "a" + word[at + 1:]}
    return sorted(w for w in words if len(w) >= 7)


def test_near_words_equal_those_of_comparing_all_pairs(spark, monkeypatch):
    words = made_up_words(900)
    monkeypatch.setattr(spelling, "SUBTREE", 40)  # so that several levels divide the words
    monkeypatch.setattr(spelling, "BLOCK", 64)
    table = spark.createDataFrame([(w, i % 97) for i, w in enumerate(words)], "word string, n long")
    got = Counter((r["word"], r["near"], r["near_n"]) for r in spelling.near_words(table).collect())
    assert got == Counter((a, b, j % 97) for a in words for j, b in enumerate(words) if one_apart(a, b)) and len(got) > 900


def test_forms_lead_to_the_most_frequent_root(spark):
    rows = [("Straßen", 1000), ("straßen", 10), ("strassen", 90), ("straßem", 1), ("strabem", 1), ("Straßes", 1000), ("lonelyword", 5),
            ("x" * 30_000, 2), ("x" * 30_001, 20)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["straßen"] == (10, 2, "Straßen", 1000, "Straßen")
    assert got["straßem"] == (1, 2, "straßen", 10, "Straßen")
    assert got["strabem"] == (1, 1, None, None, "strabem")
    assert got["Straßen"] == (1000, 2, None, None, "Straßen")
    assert got["lonelyword"] == (5, 0, None, None, "lonelyword")
    assert got["x" * 30_000][2] == "x" * 30_001
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_in_lower_case(spark):
    texts = ["Government GOVERNMENT governments, naïveté×÷Å été " * 40, None, "", "governments1governments", "parliament"]
    want = Counter("".join(c.lower() if c.isascii() else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, Word string")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7}
