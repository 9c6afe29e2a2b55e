"""BPE encoding and decoding of whole texts, with a segment tree over the ranks of adjacent pairs.

The leaves of the tree are the pairs of neighbouring symbols in a word, each with
its merge's rank. The root names the leftmost pair of the lowest rank. Merging it
changes three leaves, each with a logarithmic number of updates, so a word of any
length, also one of a million letters without a space, takes n log n steps.

Normalising and splitting a text into words follow the tokenizer file's own rules.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualnet.llm.words import pieces

#: Words whose tokens a task remembers; it forgets all of them when there are more.
MAX_KNOWN_WORDS = 1 << 18
#: Longest word worth remembering.
MAX_KNOWN_LENGTH = 64
#: A word with the space before it, or white space. Neither normalising nor splitting a text reaches beyond these.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Above every rank and place in a word.
NONE = 1 << 62


class Bpe:
    """Encodes and decodes by one tokenizer file of byte-pair merges, given as its JSON text."""

    def __init__(self, spec: str):
        fields = json.loads(spec)
        model = fields["model"]
        unusual = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback",
                               "ignore_merges") if model.get(k)]
        added = fields["added_tokens"]
        if model.get("type", "BPE") != "BPE" or unusual or not fields["pre_tokenizer"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"only plain BPE tokenizers are supported: {unusual or 'model, splitting or added tokens'}")
        library = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer, self.decoder = library.normalizer, library.pre_tokenizer, library.decoder
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((self.ids[left], self.ids[right]), (rank, self.ids[left.removesuffix(self.suffix) + right]))
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.known: dict[str, bytes] = {}
        self.has_long = False
        # The same merges as sorted arrays, and each letter's id inside and at the end of a word.
        pairs = np.array([left << 32 | right for left, right in self.merges], np.int64)
        order = np.argsort(pairs)
        ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)
        self.pairs, self.ranks = np.append(pairs[order], NONE), np.append(ranks[order], -1)
        self.merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self.merged[ranks] = [token for _, token in self.merges.values()]
        self.letters = np.full((2, sys.maxunicode + 1), -1, np.int32)
        for token, i in self.ids.items():
            for last in (0, 1):
                letter = token.removesuffix(self.suffix) if last else token
                if len(letter) == 1 and letter + self.suffix * last == token:
                    self.letters[last, ord(letter)] = i

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        split = [self.special_pattern.split(text) if self.special_pattern else [text] for text in texts]
        parts = [[CHUNK.findall(part) for part in text[::2]] for text in split]
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        self._learn({word for text in parts for part in text for word in part}.difference(self.known))
        find = self.known.__getitem__
        encoded = []
        for special, text in zip(split, parts):
            found = [b"".join(map(find, text[0]))]
            for name, part in zip(special[1::2], text[1:]):
                found += [np.array([self.special[name]], "<u4").tobytes(), *map(find, part)]
            encoded.append(b"".join(found))
        for long in [word for word in self.known if len(word) > MAX_KNOWN_LENGTH] if self.has_long else []:
            del self.known[long]
        self.has_long = False
        return encoded

    def _learn(self, chunks: set[str]) -> None:
        """Find the tokens of new words."""
        spaced = [chunk for chunk in chunks if chunk[0] == " " and not chunk[-1].isspace()]
        single = [chunk for chunk in chunks if chunk[0] != " " or chunk[-1].isspace()]
        words: list[str] = []
        counts = []
        for chunk in single:
            found = self._split(chunk)
            counts.append(len(found))
            words += [word for word, _ in found]
        # Words with a space before them are split in one go: there is one space for each.
        text = "".join(spaced)
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        found = self.pre_tokenizer.pre_tokenize_str(text) if text else []
        words += [word for word, _ in found]
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        owner = np.searchsorted(spaces, np.array([at for _, (at, _) in found], np.int64), "right") - 1
        ends = np.cumsum(np.concatenate([np.array(counts, np.int64), np.bincount(owner, minlength=len(spaced))])).tolist()
        tokens = self._merge_all(words)
        start = 0
        for chunk, end in zip(single + spaced, ends):
            self.known[chunk] = tokens[start] if end == start + 1 else b"".join(tokens[start:end])
            start = end
            self.has_long |= len(chunk) > MAX_KNOWN_LENGTH

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text) if self.normalizer else text)

    def _merge_all(self, words: list[str]) -> list[bytes]:
        """The tokens of many words: short ones of about a length are merged side by side."""
        found = [b""] * len(words)
        lengths = np.array([len(word) for word in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(lengths)
        is_last = np.zeros(len(codes), np.int64)
        is_last[ends[lengths > 0] - 1] = 1
        symbols = self.letters[is_last, codes]
        unknown = np.unique(np.searchsorted(ends, np.flatnonzero(symbols < 0), "right"))
        alone = lengths > MAX_KNOWN_LENGTH
        alone[unknown] = True
        for at in np.flatnonzero(alone).tolist():
            found[at] = np.array(self._merge(words[at]), "<u4").tobytes()
        longest = 1
        while longest <= MAX_KNOWN_LENGTH:
            some = np.flatnonzero(~alone & (lengths > longest // 2) & (lengths <= longest))
            places = np.minimum((ends - lengths)[some, None] + np.arange(longest), len(codes) - 1)
            rows = np.where(np.arange(longest) < lengths[some, None], symbols[places] if len(some) else 0, -1).astype(np.int64)
            if longest > 1:
                self._merge_rows(rows)
            sizes = 4 * np.count_nonzero(rows >= 0, axis=1)
            packed, stops = rows[rows >= 0].astype("<u4").tobytes(), np.cumsum(sizes).tolist()
            start = 0
            for at, stop in zip(some.tolist(), stops):
                found[at] = packed[start:stop]
                start = stop
            longest *= 2
        return found

    def _ranked(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """The leaves of pairs: rank and place, or NONE where they don't merge."""
        pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at] * size + place, NONE)

    def _merge_rows(self, symbols: np.ndarray) -> None:
        """Merge each row's symbols in place, as in _merge; -1 marks places that are free."""
        n, size = symbols.shape
        tree = np.full((n, 2 * size), NONE)
        tree[:, size:-1] = self._ranked(symbols[:, :-1], symbols[:, 1:], np.arange(size - 1), size)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        before, after = np.tile(np.arange(-1, size - 1), (n, 1)), np.tile(np.arange(1, size + 1), (n, 1))
        row = np.flatnonzero(tree[:, 1] != NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            symbols[row, at], symbols[row, gone] = self.merged[rank], -1
            right, left = after[row, gone], before[row, at]
            after[row, at] = right
            inside = right < size
            before[row[inside], right[inside]] = at[inside]
            own = symbols[row, at]
            tree[row, size + gone] = NONE
            tree[row, size + at] = self._ranked(own, np.where(inside, symbols[row, np.minimum(right, size - 1)], -1), at, size)
            # A word's first symbol has no pair on its left; its own leaf is then written twice.
            first = left < 0
            left = np.where(first, at, left)
            tree[row, size + left] = np.where(first, tree[row, size + at], self._ranked(symbols[row, left], own, left, size))
            nodes = size + np.stack([gone, at, left])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
            row = row[tree[row, 1] != NONE]

    def _merge(self, word: str) -> list[int]:
        """Merge the leftmost pair of the lowest rank until no pair can be merged."""
        letters = [*word[:-1], word[-1] + self.suffix] if word else []
        symbols = [self.ids[x] for x in letters if x in self.ids]
        n = len(symbols)
        if n < 2:
            return symbols
        merges = self.merges
        size = 1 << (n - 2).bit_length()
        # A leaf is rank * size + place, so the least one is also the leftmost of its rank.
        tree = [NONE] * (2 * size)
        for at in range(n - 1):
            if merge := merges.get((symbols[at], symbols[at + 1])):
                tree[size + at] = merge[0] * size + at
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def update(at: int) -> None:
            right = after[at]
            merge = merges.get((symbols[at], symbols[right])) if symbols[at] >= 0 and right < n else None
            node = size + at
            tree[node] = merge[0] * size + at if merge else NONE
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] != NONE:
            at = tree[1] % size
            gone = after[at]
            symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            if gone < n - 1:
                update(gone)
            update(at)
            if before[at] >= 0:
                update(before[at])
        return [x for x in symbols if x >= 0]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids, special tokens included; ids without a token are skipped."""
        tokens = [self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist() if i in self.tokens]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


@functools.lru_cache(maxsize=2)
def _loaded(spec: str) -> Bpe:
    return Bpe(spec)


def _spec(spark: SparkSession, path: str):
    """The tokenizer file, read once and sent to every executor: a few megabytes whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text: doc_id and tokens, the ids packed as little-endian unsigned 32-bit integers.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is
    the path of a tokenizer file (JSON) on the machine that plans the job. No
    special tokens are added, but their strings inside a text become their ids.
    A NULL or empty text has no tokens. Every row gives a row, also repeated
    ones and those without a doc_id. An empty table gives an empty result.
    """
    spec = _spec(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(spec.value)
        for batch in pieces(batches):
            tokens = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode packed token ids: all columns of ``encoded``, and the text as decoded.

    A tokenizer file without a decoder gives its tokens with a space between
    them. NULL tokens give an empty text.
    """
    spec = _spec(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [bpe.decode(ids or b"") for ids in part.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text and report n_tokens, ids_sha256 and decoded_sha256 for each doc_id."""
    return decode_tokens(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
