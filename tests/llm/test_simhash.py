"""Fingerprints and groups against direct calculations."""
import random
import re

import xxhash

from meterwise.llm.components import connected
from meterwise.llm.simhash import fingerprint, near_codes, near_duplicates


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "")) if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hs = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


def groups_of(items, linked):
    """Smallest member of each item's group, by spreading minima until nothing changes."""
    low = {i: i for i in items}
    while True:
        new = {i: min(low[j] for j in items if linked(i, j)) for i in items}
        if new == low:
            return low
        low = new


def test_fingerprint_matches_definition():
    for text in [None, "", " \n", "One", "one TWO", "É È ä Ö", "a b c", "a b c d\x0be f a b c", "x y z w", "w " * 300]:
        assert (fingerprint(text, 3) & (2**64 - 1)) == plain_fingerprint(text)


def test_links_connect_all_near_codes(spark):
    rnd = random.Random(5)
    codes = {rnd.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for c in list(codes):
        for _ in range(4):
            c ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3])))
            codes.add(c)
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    links = near_codes(spark.createDataFrame([(c,) for c in signed], "code long"))
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in links.collect())
    got = {r.node: r.component for r in connected(links).collect()}
    want = groups_of(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {c: got.get(c, c) for c in signed} == want


def test_groups_of_documents(spark):
    base = "the quick brown fox jumps over the lazy dog " * 40
    rows = [("c", base, 9), ("c", base + "end", 4), ("c", base, 9), ("c", None, 7), ("c", "", 6), ("c", "other words here", 5),
            ("c", None, None)]
    df = spark.createDataFrame(rows, "code string, text string, doc_id long")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(df).collect()), key=str)
    near = (fingerprint(base, 3) ^ fingerprint(base + "end", 3)).bit_count() <= 2
    assert got == sorted([(9, 4 if near else 9)] * 2 + [(4, 4), (7, 6), (6, 6), (None, 6), (5, 5)], key=str)
    assert near_duplicates(df.limit(0)).collect() == []
