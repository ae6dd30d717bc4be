import os
import random

import pytest

from bidlens.llm.bpe import ByteBpe, default_ranks_file, encode_texts, token_digests

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def whole(texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    t.no_truncation()
    t.no_padding()
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    r = random.Random(5)
    kinds = ["a", " ", "ab", "\n \t", "don't we'll ", "0123456789", "é漢字🙂 ", "<|endoftext|>x", "!?.., ", "The word of  the day\n", "  \r\n"]
    texts = [k * (900 // len(k)) for k in kinds]
    texts += ["".join(r.choice(kinds) * r.randint(1, 9) for _ in range(60)) for _ in range(60)]
    texts += ["".join(r.choice("aabcdeéß ") for _ in range(1500)) for _ in range(20)]
    return texts + ["".join(r.choice("abcdefghijklmnopqrst") for _ in range(2000)) for _ in range(20)] + ["", "x"]


def test_joined_pieces_equal_the_whole_encoding():
    texts = odd_texts()
    small = ByteBpe(default_ranks_file(), piece_chars=40)
    for text, ids in zip(texts, whole(texts)):
        got = small.encode(text)
        assert got.tolist() == ids, repr(text[:60])
        assert small.decode(got) == text


def test_null_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None, 0), (2, "of the", 1), (2, "of the", 1)], "doc_id long, text string, token_ids int")
    rows = encode_texts(df).orderBy("doc_id").collect()
    assert [list(r.token_ids) for r in rows] == [[], *whole(["of the"]) * 2]
    assert [r.n_tokens for r in token_digests(df).orderBy("doc_id").collect()] == [0, 2, 2]
    assert token_digests(df.limit(0)).count() == 0
