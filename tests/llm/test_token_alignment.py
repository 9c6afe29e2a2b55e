"""Tokenizer alignment against a plain version with dictionaries."""

import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from qualnet.llm import token_alignment
from qualnet.llm.token_alignment import align_tokenizers, alignment_digests

#: Made-up texts: odd letters, special tokens, a sign that the piece model writes for spaces, and no text.
TEXTS = ["Hello there, general.", "hello there", None, "", " ", "a▁b", "<|endoftext|> <s>", "über 한국어 \x00 👩‍👩‍👧", "tab\tand\n\nlines  ",
         "the cat and the dog and the " * 40, "the cat"]


def expected(texts, folder):
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment._byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([i - 3]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b_model.encode(text or "")]
        if not text or b"".join(x for _, x in a) != f" {text}".encode() or b"".join(x for _, x in b) != f" {text}".encode():
            found.append(([], [], [], ""))
            continue
        ends = []
        for side in (a, b):
            at, end = 0, {}
            for i, x in side:
                at += len(x)
                end[at] = i
            ends.append(end)
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][at], ends[1][at]) for at in common]
        counts.update(links)
        groups = []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for at, i in end.items() if low < at <= high) for end in ends))
        found.append((a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, links, groups in found]


def test_alignment_matches_dictionaries(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    texts = TEXTS + ["the cat"]
    docs = spark.createDataFrame([(min(i, 10), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, run long").repartition(6)
    want = sorted((min(i, 10), *row) for i, row in enumerate(expected(texts, folder)))
    assert sum(row[1] == 0 for row in want) == 3
    assert sorted(map(tuple, align_tokenizers(docs, *files).collect())) == want
    # Runs merged two at a time, in a tree.
    assert sorted(map(tuple, align_tokenizers(docs, *files, fan_in=2).collect())) == want
    digests = {r.doc_id: r.groups_sha256 for r in alignment_digests(docs, *files).collect()}
    assert digests[2] == "" and len(digests[0]) == 64
    assert align_tokenizers(docs.limit(0), *files).count() == 0
