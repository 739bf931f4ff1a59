"""Search for test items inside documents, against exact containment of every pair."""

from __future__ import annotations

import random
import re

from radtrack.llm import decontaminate


def plain_matches(docs, items, size=5, least=0.8):
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    grams = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    out = set()
    for item_id, text in items:
        own = words(text)
        wanted = grams(own, min(size, len(own))) if own else set()
        for doc_id, doc in docs:
            share = len(wanted & grams(words(doc), min(size, len(own)))) / len(wanted) if wanted else 0
            if share >= least:
                out.add((doc_id, item_id, round(share, 9)))
    return out


def test_matches_exact_containment(spark, documents):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn op qr st".split()) + str(rng.randrange(9)) for _ in range(n))
    items = [(k, say(rng.randrange(5, 60))) for k in range(40)] + [(90, None), (91, "?!"), (92, "Rare word"), (93, "")]
    texts = [None, "", "nothing here", "a rare, WORD indeed", say(5000)]
    for _, text in items[:40]:
        words = text.split()
        for changes in (0, 1, 2, 3):
            changed = list(words)
            for place in rng.sample(range(len(words)), min(changes, len(words))):
                changed[place] = "zz"
            texts.append(f"{say(rng.randrange(300))}\n\"{' '.join(changed).upper()}\", {say(30)}")
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, i) for i, t in items], "item_id long, text string, doc_id long")
    for limit in (decontaminate.BLOCK_CHARS, 500):
        found = decontaminate.contaminated(spark, documents(docs), table, block_chars=limit).collect()
        assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == plain_matches(docs, items)
    assert len(found) > 50


def test_clean_documents_stay(spark, documents):
    item = "one two three four five six seven"
    rows = documents([(1, "x " + item), (2, "one two three four"), (2, "one two three four"), (None, "y " + item), (3, None)])
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.without_contaminated(spark, rows, table)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "2", "3", "None"]
    assert decontaminate.without_contaminated(spark, rows, table.where("false")).count() == 5
    assert decontaminate.contaminated(spark, rows.where("false"), table).count() == 0


def test_text_ids(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([("d1", f"x {item}"), ("d2", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([("item-a", item)], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.contaminated(spark, docs, items).collect()] == [("d1", "item-a", 1.0)]
