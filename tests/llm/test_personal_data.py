"""Personal data: formats against plain patterns, and identifiers found by their context.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re

from radtrack.llm import personal_data as pd

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_formats(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number: str) -> bool:
        total = 0
        for k, d in enumerate(map(int, reversed(number))):
            total += d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
        return total % 10 == 0

    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_formats_match_plain_patterns():
    rng = random.Random(6)
    parts = ["4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "a@b.c", "@", ".", "%", "é",
             "+1 (555) 555-0100", "+", "(", "-", " ", "7", "42", "x.y+z@mail-1.example.com", "٣", "\n", "a"]
    texts = ["", "@@", "a@b", "a@b.c%d@e.f", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "x" * 9000, "7" * 9000, "a@" * 500]
    for text in texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(6000)]:
        assert pd.find_formats(text) == plain_formats(text), text


def made_up_letters() -> list[str]:
    rng = random.Random(8)
    number = lambda: f"K{rng.randrange(10**7, 10**8)}"
    words = lambda: " ".join(rng.choice("the of and then some words here".split()) for _ in range(12))
    texts = [f"{words()} customer reference: m{k}@example.com. {words()}" for k in range(30)]
    texts += [f"{words()} customer reference {number()} {words()}" for k in range(8)]
    texts += [f"{words()} the m{k}@example.com {words()}" for k in range(30)]
    return texts + [f"{words()} the {number()} {words()}" for k in range(8)]


def test_context_finds_new_identifiers_only_after_telling_words(spark, documents):
    texts = made_up_letters()
    rows = documents([*enumerate(texts), (None, texts[30]), (30, texts[30]), (30, texts[31]), (99, None), (98, "")])
    found = pd.find_personal_data(spark, rows).collect()
    assert len(found) == len(texts) + 5
    for r in found:
        new = [s for s in r.spans if s.kind == pd.FOUND_KIND]
        assert r.base == r.spans[:len(r.base)]
        assert bool(new) == (r.doc_id is None or 30 <= r.doc_id < 38)
    by_id = {r.doc_id: r for r in found if r.doc_id != 30}
    span = by_id[31].spans[0]
    assert re.fullmatch(r"K\d{8}", texts[31][span.start:span.end])
    assert pd.find_personal_data(spark, rows.where("false")).count() == 0


def test_patterns_far_from_the_seeds_are_found(spark, documents):
    names = ["invoice", "account", "badge", "locker", "parcel", "ticket"]
    texts = [f"invoice m{k}@example.com" for k in range(200)]
    # Each word introduces identifiers that the word before it introduces too, and new ones.
    for step, name in enumerate(names):
        texts += [f"{word} N{step}{k:05}" for k in range(100) for word in names[step:step + 2]]
    found = pd.find_personal_data(spark, documents(texts)).collect()
    assert all(r.spans for r in found)


def test_everyday_words_before_addresses_mark_nothing(spark, documents):
    texts = [f"sent to m{k}@example.com" for k in range(30)] + ["sent to K4711081"]
    texts += ["a letter was sent to the office and then sent to me"] * 40
    found = pd.find_personal_data(spark, documents(texts)).collect()
    assert {s.kind for r in found for s in r.spans} == {"email"}


def test_uses_are_counted_in_all_texts(spark, documents):
    texts = ["Sent to a@b.example to you. To you!", "sent to", "sent to me", None, ""]
    patterns = spark.createDataFrame([("to",), ("sent to",), ("you",), ("to you",)], "pattern string")
    uses = {r.pattern: r.uses for r in pd.pattern_uses(documents(texts), patterns).collect()}
    assert uses == {"to": 4, "sent to": 2, "you": 1, "to you": 1}


def test_masking(spark, documents):
    texts = made_up_letters()
    rows = documents([*enumerate(texts), (None, "call +1 (555) 555-0100 or a@b.example"), (98, None)])
    masked = pd.mask_personal_data(spark, rows)
    assert masked.columns == rows.columns
    out = {r.doc_id: r for r in masked.collect()}
    assert len(out) == len(texts) + 2 and out[98].text is None
    assert out[None].text == "call <phone> or <email>" and out[None].n_chars == len(out[None].text)
    assert "customer reference <identifier>" in out[33].text and "K" not in out[33].text
    assert out[len(texts) - 1].text == texts[-1]
    assert pd.mask_text("abcdef", [("x", 1, 3), ("y", 2, 5)]) == "a<x>f"
