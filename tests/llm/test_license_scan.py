import re

from tablescout.llm import license_scan
from tablescout.llm.license_scan import NAMES, NOTICES

PERMISSION = NOTICES[1].text.split()


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    return {r["doc_id"]: r for r in license_scan.scan(docs).collect()}


def test_names_are_found_wherever_their_words_stand(spark):
    texts = ["The MIT-License; mit license license mit license", "GNU General\nPublic LICENSE. cc by CC, BY", "gnu general license",
             "apache licenses", None, "", "cc", "by cc", "é" * 50_000 + " apache_license", "apache license " * 3000]
    got = found(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        want = sorted((t.label, at) for t in NAMES for at in range(len(words)) if words[at:at + len(t.text.split())] == t.text.split())
        places = [p for p in got[i]["found"] if p["template"] < len(NAMES) and p["matches"]]
        assert got[i]["n_words"] == len(words)
        assert sorted((p["label"], p["first_word"]) for p in places) == want


def test_changed_notices_are_found_by_most_of_their_words(spark):
    inserted = [*PERMISSION[:40], "very", "new", *PERMISSION[40:]]
    left_out = [*PERMISSION[:30], *PERMISSION[31:]]
    half = PERMISSION[:35]
    twice = ["before", *PERMISSION, "between", *PERMISSION]
    got = found(spark, [" ".join(t) for t in (PERMISSION, inserted, left_out, half, twice)])
    places = {i: [(p["first_word"], p["matches"]) for p in r["found"] if p["template"] == len(NAMES) + 1] for i, r in got.items()}
    size = len(license_scan.words_of(" ".join(PERMISSION)))
    assert places == {0: [(0, True)], 1: [(0, True)], 2: [(0, True)], 3: [(0, False)], 4: [(1, True), (size + 2, True)]}
    whole, changed = (next(p for p in got[i]["found"] if p["template"] == len(NAMES) + 1) for i in (0, 1))
    assert whole["similarity"] == 1 and whole["last_word"] == size - 1
    assert 0.8 <= changed["similarity"] < 1 and changed["last_word"] == size + 1


def test_short_statements_name_the_version(spark):
    got = found(spark, ["Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.",
                        "Licensed under the Apache License, Version 2.0."])
    labels = {i: sorted({p["label"] for p in r["found"] if p["matches"]}) for i, r in got.items()}
    assert labels == {0: ["cc-by", "cc-by-nc-4.0"], 1: ["gpl", "gpl-3.0"], 2: ["apache", "apache-2.0"]}


def test_no_texts_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert license_scan.scan(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "mit license"), (None, "mit license"), (4, "mit license"), (4, "mit license")]
    assert [len(r["found"]) for r in license_scan.scan(spark.createDataFrame(rows, schema)).collect()] == [1, 1, 1, 1]
