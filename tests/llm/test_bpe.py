"""Encoding and decoding agree with the public tokenizer library on any text."""

import hashlib
import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlens.llm.bpe import TEXTS_AT_ONCE, VOCABULARY, encoded_and_decoded, packed, read_vocabulary
from streamlens.llm.bpe import token_digests, vocabulary

TEXTS = [
    None, "", " ", "\n\t ", "Hello, World's  123", "it's we'll I'D they've", "ÀÉÎ Straße ὈΔΥΣΣΕΎΣ ΣΑΣ İstanbul",
    "<|startoftext|> mid<|endoftext|>dle", "<|endoftext|", "日本語テキスト 🙂🙂 ok", "e\u0301 vs \u00e9",
        "a\x1cb\x85c\u00a0d\u3000e",
    "x" * 3000, "ab" * 2000 + "! " + "?!" * 500, "don''t ''' 's", "\x00\x01", "ﬁ ﬂ ½ Ⅷ ²",
]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_odd_texts_match_the_library():
    own, theirs = vocabulary(read_vocabulary()), library()
    for text in TEXTS:
        expected = theirs.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == packed(expected), text
        assert own.decode(packed(expected)) == theirs.decode(expected, skip_special_tokens=False), text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", categories=("L", "N", "P", "S", "Z", "M")), max_size=40))
def test_any_text_matches_the_library(text):
    own, theirs = vocabulary(read_vocabulary()), test_any_text_matches_the_library.library
    assert own.encode(text) == packed(theirs.encode(text, add_special_tokens=False).ids)


test_any_text_matches_the_library.library = library()


def test_digests_of_a_table(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "extra"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = token_digests(docs).collect()
    theirs = library()
    expected = []
    for doc_id, text, _ in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_digests(docs.limit(0)).count() == 0


def test_a_worker_holds_few_texts_and_forgets_words_after_a_task():
    own = vocabulary(read_vocabulary())
    texts = [f"text {i}" for i in range(2 * TEXTS_AT_ONCE + 1)]
    frames = list(encoded_and_decoded(iter([pd.Series(texts), pd.Series(TEXTS, dtype=object)]), own))
    assert max(map(len, frames)) <= TEXTS_AT_ONCE and not own.known
    assert [i for f in frames for i in f["ids"]] == [own.encode(t) for t in texts + TEXTS]
