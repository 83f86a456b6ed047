"""Token ids against the tokenizer on whole texts, and the round trip to the text's bytes."""

import os

import tiktoken

from pressroom.llm.byte_bpe import PATTERN, decode_ids, encode_and_decode, encode_texts, load_ranks, rank_file, split_long
from tests.llm.odd_rows import documents, rows_of

TEXTS = [None, "", " ", "Hello world's  end \n\n x", "<|endoftext|>", "数字 一二三 🙂" * 50, "a" * 120_000,
         "word " * 30_000, "x\n  \n y's 12 " * 9_000, " " * 60_000 + "a", "né\u2003b \x1c c\x85" * 9_000]


def test_ids_match_and_decode(spark):
    ranks = load_ranks(rank_file(os.environ["TOKENIZER_DIR"]))
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(TEXTS))
    found = rows_of(decode_ids(encode_texts(documents(spark, rows), ranks), ranks))
    for doc, text in rows:
        assert found[doc].ids == whole.encode_ordinary(text or "")
        assert bytes(found[doc].decoded) == (text or "").encode()
    assert rows_of(encode_and_decode(documents(spark, rows), ranks)) == found
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_long_texts_are_cut_without_loss():
    text = "ab cd\nef " * 100
    parts = split_long(text, 10)
    assert "".join(parts) == text and len(parts) > 50
    assert all(p[0] in " \n" for p in parts[1:])
