"""Removal of repeated byte strings against a comparison of all strings."""

import random

from ledgerline.llm import suffix_dedup


def made_up(seed, n, letters="abcdefgh éß"):
    pick = random.Random(seed)
    return "".join(pick.choice(letters) for _ in range(n))


def expected(rows):
    """(kept, bytes, removed, spans) of (id, text) rows with different ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        keep = bytearray(b"\1" * len(data))
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                keep[i: i + 100] = bytes(100)
            seen.add(data[i: i + 100])
        kept = bytes(b for b, k in zip(data, keep) if k)
        spans = sum(1 for i, k in enumerate(keep) if not k and (i == 0 or keep[i - 1]))
        out[doc_id] = (kept, len(data), len(data) - len(kept), spans)
    return out


def test_equals_a_comparison_of_all_strings(spark):
    shared, other = made_up(1, 400), made_up(2, 130)
    rows = [(9 * i + 3, made_up(10 + i, 60 * i) + shared + made_up(50 + i, 90)) for i in range(12)]
    rows += [
        (1, made_up(3, 300) + other + made_up(4, 50) + other + other), (5, shared), (6, shared), (7, shared[:99]),
        (200, "x" * 700), (201, "x" * 350 + "y" * 101), (202, "ab" * 300), (203, ""), (204, None),
        (205, made_up(5, 30_000) + shared[50:200] + made_up(6, 3_000) + shared[30:180]), (206, "\0" * 150 + "\0a" * 90),
    ]
    want = expected(rows)
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, trigger string").repartition(5)
    for most in (suffix_dedup.MAX_SORTED, 2):
        got = suffix_dedup.drop_repeated_strings(docs, max_sorted=most).collect()
        assert {r.doc_id: (bytes(r.kept.data), *r.kept[1:]) for r in got} == want
        assert len(got) == len(rows) and got[0].trigger == "own"


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = made_up(7, 500)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, made_up(8, 99) + text), (8, text)], "doc_id long, text string")
    got = suffix_dedup.drop_repeated_strings(docs).collect()
    assert sorted(r.kept.n_removed for r in got if r.doc_id != 8) == [0, 0, 0, 0]
    assert [r.kept.n_removed for r in got if r.doc_id == 8] == [len(text.encode())]
    assert suffix_dedup.drop_repeated_strings(docs.where("false")).count() == 0
