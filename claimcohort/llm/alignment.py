"""Align the tokens of two public tokenizers over whole texts.

A byte-level tokenizer and a piece tokenizer cut each text in their own way.
Where both end a token at the same byte, one group of tokens ends. The
tokenizers' own character spans give those places wherever every span covers
exactly its token; where tokens share a character, as byte pieces do, the
decoded bytes of the tokens place the cuts inside it.

Two tokens that end together hold the same last bytes, so one is an ending of
the other. That bounds the pairs that any corpus can link by the vocabularies
alone, and lets their counts travel as one small array.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.llm.texts import shared, text_udf

SLICE = 1 << 20
ALIGNED = "struct<n_a:long,n_b:long,n_groups:long,groups:string,links:array<int>>"
FIELDS = ["n_a", "n_b", "n_groups", "groups", "links"]
REMEMBERED = 1 << 17
RUN = 32
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SPACE_PIECE = "▁"
# A token never runs from a word into the space after it, so texts are cut there.
STRETCH_END = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
ACROSS = re.compile(rb"[^\x09-\x0d\x20\x80-\xff] ")


class Tokenizers(NamedTuple):
    """Both tokenizers as files' contents, so that executors need no files of their own."""

    by_bytes: str
    by_pieces: bytes


def read_tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return Tokenizers(a.read(), b.read())


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 letters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def vocabularies(files: Tokenizers) -> tuple[list[bytes], list[bytes]]:
    """Bytes of every token of both tokenizers, by id."""
    import sentencepiece
    from tokenizers import Tokenizer

    letters = byte_letters()
    names = Tokenizer.from_str(files.by_bytes).get_vocab()
    a = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        a[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files.by_pieces)
    b = []
    for i in range(pieces.get_piece_size()):
        name = pieces.id_to_piece(i)
        one = BYTE_PIECE.fullmatch(name)
        b.append(bytes([int(one[1], 16)]) if one else name.replace(SPACE_PIECE, " ").encode())
    return a, b


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted codes ``a * len(b) + b`` of all token pairs of which one is an ending of the other."""
    found = set()
    for longer, shorter, code in ((a, b, lambda i, j: i * len(b) + j), (b, a, lambda i, j: j * len(b) + i)):
        ids: dict[bytes, list[int]] = {}
        for j, token in enumerate(shorter):
            ids.setdefault(token, []).append(j)
        for i, token in enumerate(longer):
            for cut in range(len(token)):
                found.update(code(i, j) for j in ids.get(token[cut:], ()))
    return np.array(sorted(found), dtype=np.int64)


def token_ends(spans: Iterable[list[tuple[int, int]]], before: np.ndarray, sizes: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends, from spans that count characters in runs of text.

    ``before`` counts the characters before each token's run. Spans that
    disagree with the tokens' own bytes share characters; the decoded bytes
    then place the ends.
    """
    flat = chain.from_iterable(chain.from_iterable(spans))
    ends = char_starts[np.fromiter(flat, np.int64, 2 * len(sizes))[1::2] + before]
    exact = np.cumsum(sizes)
    shared_char = ends != exact
    ends[shared_char] = exact[shared_char]
    return ends


class Vocabulary:
    """Bytes and sizes of all tokens, and their ids as text with the sign that follows them."""

    def __init__(self, tokens: list[bytes], last: str) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.inner, self.last = (np.array([f"{i}{sign}" for i in range(len(tokens))], dtype=object) for sign in (",", last))


class Part(NamedTuple):
    """Alignment of one stretch of text; ``links`` holds 32-bit numbers."""

    n_a: int
    n_b: int
    n_groups: int
    changed: int
    groups: str
    links: bytes


class Aligner:
    """Aligns texts in a task. Stretches met before are looked up, not tokenized again."""

    def __init__(self, files: Tokenizers, links: np.ndarray) -> None:
        import sentencepiece
        from tokenizers import Tokenizer, processors

        self.first = Tokenizer.from_str(files.by_bytes)
        self.first.encode_special_tokens = True
        self.first.post_processor = processors.ByteLevel(trim_offsets=False)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.by_pieces)
        self.a, self.b = map(Vocabulary, vocabularies(files), "|;")
        self.links = links
        self.parts: dict[str, Part] = {}

    def learn(self, new: list[str]) -> None:
        """Align new stretches, tokenized in short runs."""
        runs = ["".join(new[i : i + RUN]) for i in range(0, len(new), RUN)]
        data = "".join(runs).encode()
        tokens = self.first.encode_batch(runs, add_special_tokens=False)
        pieces = self.second.encode([r[1:] for r in runs], out_type="offset_mapping", num_threads=1)
        each_a, each_b = [t.ids for t in tokens], [p["ids"] for p in pieces]
        ids_a, ids_b = (list(chain.from_iterable(each)) for each in (each_a, each_b))
        if any(b"".join([v.tokens[i] for i in ids]) != data for v, ids in ((self.a, ids_a), (self.b, ids_b))):
            # A tokenizer changes some stretch: halve the list until it stands alone.
            if len(new) == 1:
                self.parts[new[0]] = Part(0, 0, 0, 1, "", b"")
            else:
                self.learn(new[: len(new) // 2])
                self.learn(new[len(new) // 2 :])
            return
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        starts = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80), len(data))
        before = np.cumsum([0, *map(len, runs[:-1])])
        before_a, before_b = np.repeat(before, [*map(len, each_a)]), np.repeat(before + 1, [*map(len, each_b)])
        ends_a = token_ends((t.offsets for t in tokens), before_a, self.a.sizes[ids_a], starts)
        ends_b = token_ends((p["offsets"] for p in pieces), before_b, self.b.sizes[ids_b], starts)
        ends, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        pairs = np.searchsorted(self.links, ids_a[last_a] * len(self.b.tokens) + ids_b[last_b]).astype(np.int32)

        # Written in the order a1,a2|b1; every group, and so every stretch, is one run of names.
        names = np.empty(len(ids_a) + len(ids_b), dtype=object)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)
        place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
        names[place_a], names[place_b] = self.a.inner[ids_a], self.b.inner[ids_b]
        names[place_a[last_a]], names[place_b[last_b]] = self.a.last[ids_a[last_a]], self.b.last[ids_b[last_b]]
        names = names.tolist()

        stop = np.searchsorted(ends, starts[np.cumsum([len(s) for s in new])]) + 1
        groups = np.diff(stop, prepend=0).tolist()
        n_a, n_b = (np.diff(last[stop - 1], prepend=-1).tolist() for last in (last_a, last_b))
        at = done = 0
        for s, a, b, n in zip(new, n_a, n_b, groups, strict=True):
            text = "".join(names[at : at + a + b])[:-1]
            self.parts[s] = Part(a, b, n, 0, text, pairs[done : done + n].tobytes())
            at, done = at + a + b, done + n

    def look_up(self, stretches: list[str]) -> list[Part]:
        if len(self.parts) > REMEMBERED:
            self.parts = {}
        new = [s for s in stretches if s not in self.parts]
        # White space at the end of a text would run on into the next stretch.
        for alone in [s for s in new if s[-1].isspace()]:
            self.learn([alone])
        if new := [s for s in new if not s[-1].isspace()]:
            self.learn(new)
        return [self.parts[s] for s in stretches]

    def __call__(self, texts: pa.Array) -> pa.Array:
        cut = [STRETCH_END.split(f" {t}") if t else [] for t in texts.to_pylist()]
        stretches = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        which, distinct = stretches.indices.to_numpy(), stretches.dictionary.to_pylist()
        *numbers, groups, links = zip(*self.look_up(distinct)) if distinct else [()] * len(Part._fields)
        text = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
        sums = [np.bincount(text, np.array(n, dtype=float)[which], len(cut)).astype(np.int64) for n in numbers]
        changed = sums.pop() > 0
        for s in sums:
            s[changed] = 0
        groups, links = (np.array([*x, None], dtype=object)[which].tolist() for x in (groups, links))
        stops = np.cumsum([len(c) for c in cut]).tolist()
        own = [slice(a, a if c else b) for a, b, c in zip([0, *stops], stops, changed)]
        joined = pa.array([";".join(groups[o]) for o in own], pa.string())
        pairs = np.frombuffer(b"".join([b"".join(links[o]) for o in own]), dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums[2])).astype(np.int32)), pa.array(pairs))
        return pa.StructArray.from_arrays([*map(pa.array, sums), joined, lists], names=FIELDS)


class Alignment:
    """Two tokenizers with the pairs of tokens that texts can link."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.files = read_tokenizers(byte_file, piece_file)
        a, b = vocabularies(self.files)
        if any(ACROSS.search(token) for token in a + b):
            raise ValueError("a token runs from a word into the next space")
        self.links = possible_links(a, b)
        self.of_b = self.links % len(b)

    def align(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with a column ``aligned``: n_a, n_b, n_groups, groups and links.

        ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``; ``links``
        numbers the token pair that closes each group. Texts that are null,
        empty, or that a tokenizer changes have no tokens.
        """
        model = shared(docs.sparkSession, (self.files, self.links))
        return docs.withColumn("aligned", text_udf(lambda: Aligner(*model()), ALIGNED, SLICE)(text_col))

    def count_links(self, aligned: DataFrame, links_col: str = "links") -> np.ndarray:
        """How often the corpus links each possible pair.

        Only totals reach Spark's driver, one for each possible pair at most.
        """
        counts = np.zeros(len(self.links), dtype=np.int64)
        found = aligned.select(F.explode(links_col).alias("link")).groupBy("link").count().toPandas()
        counts[found["link"].to_numpy(dtype=np.int64)] = found["count"].to_numpy()
        return counts

    def score_links(self, aligned: DataFrame, counts: np.ndarray, links_col: str = "links") -> DataFrame:
        """``aligned`` with ``support``: n_best and count_sum of every row's links.

        ``count_sum`` adds up the corpus-wide counts of the links; ``n_best``
        counts those that are the most common of their second token, ties
        included.
        """
        top = np.zeros(int(self.of_b.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(top, self.of_b, counts)
        model = shared(aligned.sparkSession, (counts, counts == top[self.of_b]))

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count, best = model()
            for lists in batches:
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                links = lists.flatten().to_numpy()
                sums = np.zeros((2, len(lists)), dtype=np.int64)
                np.add.at(sums[0], owner, best[links])
                np.add.at(sums[1], owner, count[links])
                yield pa.StructArray.from_arrays([pa.array(x) for x in sums], names=["n_best", "count_sum"])

        return aligned.withColumn("support", F.arrow_udf(score, "struct<n_best:long,count_sum:long>")(links_col))
