"""Packed sequences hold exactly the tokenizer's ids."""
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterwise.llm.packing import LENGTH, pack
from meterwise.llm.word_tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n", "It's we'll DON'T x,. a.b ,,. 12 3.4", "É́a é ﬁ ß İ Σς ΑΣ", "a b c\x1cd\x85e​f",
       "word. word, word!? 'word' (word)", "<|endoftext|> 漢字かな", "z" * 9000, "l'été à", "́a b́", "a.́ b"]


def plain_ids(texts):
    model = Tokenizer.from_file(PATH)
    model.encode_special_tokens = True
    return [model.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_store_matches_tokenizer():
    got = [ids.tolist() for _, ids in WordTokenizer(PATH).encode(pa.array(ODD * 2, pa.string()))]
    assert got == plain_ids(ODD * 2)


def test_common_words_stay_between_tasks():
    """Words made up for the test; only those of several blocks are worth keeping."""
    tokens = WordTokenizer(PATH)
    for text in ("flumbo rask, once", "flumbo rask. twice", "flumbo"):
        list(tokens.encode(pa.array([text])))
    tokens.forget_rare()
    assert {"flumbo", "rask"} <= set(tokens.place) and not {"once", "twice"} & set(tokens.place)
    assert [ids.tolist() for _, ids in tokens.encode(pa.array(ODD + ["flumbo once rask,"]))] == plain_ids(ODD + ["flumbo once rask,"])


def test_random_unicode_matches_tokenizer():
    """Made-up strings of letters, marks and punctuation from many scripts."""
    rnd = random.Random(4)
    letters = "aBzİıßéÅΣσǅﬁ½ªʰ漢か한ไทยकि\u0307\u0301\u00a0\u3000\u200b·'-"
    texts = ["BİTTİ.", "İ!", "ﬁ?", "ªb,"] + [
        "".join(rnd.choices(letters + "   .,!?;:", k=rnd.randrange(1, 30))) for _ in range(8000)] + [
        chr(rnd.choice([rnd.randrange(0x20, 0x3000), rnd.randrange(0x3000, 0xD800), rnd.randrange(0x10000, 0x11000)])) + "x. y" for _ in range(8000)]
    got = [ids.tolist() for _, ids in WordTokenizer(PATH).encode(pa.array(texts, pa.string()))]
    assert [t for t, a, b in zip(texts, got, plain_ids(texts)) if a != b] == []


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError, match="one by one"):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip(spark):
    rnd = random.Random(1)
    texts = ODD + [" ".join(rnd.choices(["one", "two,", "Three", "4th"], k=rnd.choice([5, 300, 3000, 9000]))) for _ in range(120)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, start string")
    pieces = pack(docs).collect()
    want = {i: np.array([*ids, 2], "<u4") for i, ids in enumerate(plain_ids(texts))}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        part = want[p.doc_id][p.start:p.start + p.length]
        assert zlib.crc32(part.tobytes()) == p.ids_crc32 and p.doc_tokens == len(want[p.doc_id]) and len(part) == p.length
    for i, ids in want.items():
        spans = sorted((p.start, p.length) for p in by_doc[i])
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) == len(ids)
    for members in by_sequence.values():
        spans = sorted((p.offset, p.length) for p in members)
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) <= LENGTH
    assert len(by_sequence) * LENGTH < 1.05 * sum(map(len, want.values())) + LENGTH
    assert pack(docs.limit(0)).collect() == []
