"""BPE encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from qualnet.llm.bpe import Bpe, decode_tokens, encode_texts

#: Made-up texts with odd letters, spaces, special tokens and very long words.
TEXTS = ["It's a TEST, isn't it?  12³ ½", "", " ", "\n\n a\tb \r\n", "a<|endoftext|>b <|startoftext|>c", "<|endoftext|>",
         "Σας ΟΔΟΣ İx\u0085y 　z ﻿ q'LL", "é ́ 한국어 가 👩‍👩‍👧 \x00\x1c\x1f!", "a" * 300, "ab " * 5000,
         "".join(random.Random(1).choices("abcdeé", k=20_000))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_match_library(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    library = Tokenizer.from_file(path)
    texts = dict(enumerate(TEXTS)) | {100: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(3, TEXTS[3], "x")], "doc_id long, text string, tokens string")
    got = decode_tokens(encode_texts(docs, path), path).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_short_words_merge_as_long_ones():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        bpe = Bpe(file.read())
    pick = random.Random(2)
    words = ["".join(pick.choices("abeinrst", k=pick.randint(1, 64))) for _ in range(500)]
    assert bpe._merge_all(words) == [np.array(bpe._merge(word), "<u4").tobytes() for word in words]
