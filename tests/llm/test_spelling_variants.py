"""Spelling forms against a comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

from ledgerline.llm import spelling_variants


def distance_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if distance_one(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    rows = {}
    for word, found in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows[word] = (found[0], root, *found[1:])
    return rows


def test_forms_equal_a_comparison_of_all_words(spark):
    pick = random.Random(5)
    words = {"abcdef", "aaaaaaa", "aaaaaa", "éèàéèàÿ", "a" * 3000, "a" * 2999 + "b", "a" * 3001}
    while len(words) < 700:
        word = "".join(pick.choice("abcén") for _ in range(pick.randrange(6, 11)))
        words |= {word, word[:2] + word[3:] if len(word) > 6 else word, word[:3] + "x" + word[4:]}
    counts = {w: 5 ** pick.randrange(1, 6) + pick.randrange(2) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    for block_words in (spelling_variants.BLOCK_WORDS, 40):
        got = spelling_variants.spelling_forms(table, block_words).collect()
        assert len(got) == len(counts)
        assert {r.word: tuple(r)[1:] for r in got} == expected(counts)


def test_words_are_counted_with_their_errors(spark):
    pick = random.Random(6)
    texts = ["ÀBcdef-ghijklm×x 12 " + " ".join(pick.choice(["Horizon", "gardeners", "étés", "WINDOWS"]) for _ in range(60)) for _ in range(400)]
    rows = [*enumerate(texts), (1000, None), (1001, ""), (None, texts[0]), (3, texts[3])]
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if doc_id is not None else []:
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(6)
    got = {r.word: r.n for r in spelling_variants.word_counts(docs).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert len(got) > 4
    assert spelling_variants.spelling_forms(spelling_variants.word_counts(docs.where("false"))).count() == 0
