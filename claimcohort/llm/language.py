"""Language identification with a bidirectional recurrent network over bytes.

A gated recurrent network reads the bytes of a word in both directions and
gives every position a distribution over the languages; a document's
distribution is the mean over all positions of all its words. The state starts
anew with each word, so a word gets the same labels wherever it stands and is
read only once in each slice of texts. Backpropagation through time in numpy
trains the network on the driver, on about ``LANGUAGE_WORDS`` words of each
language, so that a rare language is learned in a collection of any size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcohort.llm.texts import byte_class, distinct, shared, text_udf, words
from claimcohort.sources.store import checkpointed

UNKNOWN = "und"
LANGUAGE_DOCUMENTS = 1_000
LANGUAGE_WORDS = 10_000
HELD_FROM = 100
LETTERS = byte_class(rb"[a-z\x80-\xff]")
PIECE = 24
SLICE = 8 << 20
RESULT = pa.struct({"lang": pa.string(), "score": pa.float64()})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """Bidirectional GRU with a softmax over ``languages`` at every byte."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "out": normal(2 * hidden, len(languages), scale=0.3),
            "bias": np.zeros(len(languages), dtype=np.float32),
        }
        for way in ("ahead", "back"):
            self.weights[f"in_{way}"] = normal(256, 3 * hidden, scale=0.3)
            self.weights[f"state_{way}"] = normal(hidden, 3 * hidden, scale=0.3)

    def _read(self, steps: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each of the ``steps`` (time x words of bytes)."""
        n = self.hidden
        table, state = self.weights[f"in_{way}"], self.weights[f"state_{way}"]
        h = np.zeros((steps.shape[1], n), dtype=np.float32)
        out = np.empty((*steps.shape, n), dtype=np.float32)
        for t, codes in enumerate(steps):
            x, a = table[codes], h @ state
            gates = _sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + reset * a[:, 2 * n :])
            if keep is not None:
                keep.append((codes, h, a[:, 2 * n :], reset, update, new))
            h = out[t] = new + update * (h - new)
        return out

    def _learn_states(self, kept: list, error: np.ndarray, way: str, grads: dict) -> None:
        """Backpropagation through time for one direction; ``error`` is the loss by each state."""
        state = self.weights[f"state_{way}"]
        d_in, d_state = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(state)
        carried = np.zeros_like(error[0])
        for (codes, h, a, reset, update, new), own in zip(reversed(kept), error[::-1], strict=True):
            d = own + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (h - new) * update * (1 - update)
            d_reset = d_new * a * reset * (1 - reset)
            np.add.at(d_in, codes, np.concatenate((d_reset, d_update, d_new), axis=1))
            d_a = np.concatenate((d_reset, d_update, d_new * reset), axis=1)
            d_state += h.T @ d_a
            carried = d * update + d_a @ state.T
        grads[f"in_{way}"], grads[f"state_{way}"] = d_in, d_state

    def _positions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        logits = np.concatenate((ahead, back), axis=2) @ self.weights["out"] + self.weights["bias"]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True)

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Distribution over the languages at each byte: time x words x languages."""
        return self._positions(self._read(steps, "ahead"), self._read(steps[::-1], "back")[::-1])

    def gradients(self, steps: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by each weight."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        ahead, back = self._read(steps, "ahead", kept["ahead"]), self._read(steps[::-1], "back", kept["back"])[::-1]
        p = self._positions(ahead, back)
        right = p[:, np.arange(len(target)), target]
        error = p.copy()
        error[:, np.arange(len(target)), target] -= 1
        error /= steps.size
        states = np.concatenate((ahead, back), axis=2)
        grads = {"out": np.einsum("tnh,tnk->hk", states, error), "bias": error.sum(axis=(0, 1))}
        by_state = error @ self.weights["out"].T
        self._learn_states(kept["ahead"], by_state[:, :, : self.hidden], "ahead", grads)
        self._learn_states(kept["back"], by_state[::-1, :, self.hidden :], "back", grads)
        return float(-np.log(right + 1e-9).mean()), grads

    def fit(self, samples: list[bytes], target: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.01):
        """Adam over batches of words of one length each."""
        rng = np.random.default_rng(1)
        sizes = np.array([len(s) for s in samples])
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            batches = []
            for size in np.unique(sizes):
                own = rng.permutation(np.flatnonzero(sizes == size))
                batches += [own[i : i + batch] for i in range(0, len(own), batch)]
            for k in rng.permutation(len(batches)):
                own = batches[k]
                codes = np.frombuffer(b"".join(samples[i] for i in own), dtype=np.uint8).reshape(len(own), -1).T
                _, grads = self.gradients(codes, target[own])
                step += 1
                for name, g in grads.items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    fixed = np.sqrt(v / (1 - 0.999**step)) + 1e-8
                    self.weights[name] -= (rate * (m / (1 - 0.9**step)) / fixed).astype(np.float32)
        return self


def _pieces(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into pieces of at most ``PIECE`` bytes: owner, start and end of each."""
    count = -(-(end - start) // PIECE)
    owner = np.repeat(np.arange(len(start)), count)
    begin = start[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    return owner, begin, np.minimum(begin + PIECE, end[owner])


def _identify(texts: pa.Array, model: ByteTagger | None) -> pa.Array:
    found = words(texts, LETTERS)
    names = model.languages if model else []
    total = np.zeros((len(texts), max(1, len(names))))
    if model and len(found.start):
        owner, start, end = _pieces(found.start, found.end)
        number, first = distinct(found.data, start, end)
        begin, size = start[first], (end - start)[first]
        sums = np.empty((len(first), len(names)), dtype=np.float32)
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            for i in range(0, len(same), 4096):
                own = same[i : i + 4096]
                sums[own] = model.label(found.data[begin[own] + np.arange(n)[:, None]]).sum(axis=0)
        text = found.text[owner]
        for k in range(len(names)):
            total[:, k] = np.bincount(text, weights=sums[number, k], minlength=len(texts))
    best, all_ = total.argmax(axis=1), total.sum(axis=1)
    plain = np.zeros(len(texts), dtype=bool)
    plain[found.text[(found.data[found.start] < 128)]] = True
    out = []
    for i, (b, whole) in enumerate(zip(best, all_, strict=True)):
        known = whole > 0 and (plain[i] or any(c.isalpha() for c in texts[i].as_py()))
        out.append({"lang": names[b], "score": float(total[i, b] / whole)} if known else {"lang": UNKNOWN, "score": 0.0})
    return pa.array(out, RESULT)


def _some_of_each(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` random rows of each ``lang``; all of them where there are no more."""
    sizes = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("size")))
    return rows.join(sizes, "lang").where(F.rand(11) * F.col("size") < limit).drop("size")


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteTagger | None:
    """A network trained on words of the labelled ``docs``; None if no row has a label and a word.

    The words come from about ``LANGUAGE_DOCUMENTS`` documents of each language.
    """
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = checkpointed(_some_of_each(rows.where("text IS NOT NULL"), LANGUAGE_DOCUMENTS))

    def split(batches):
        for batch in batches:
            found = words(batch.column("text"), LETTERS)
            owner, start, end = _pieces(found.start, found.end)
            pieces = [found.data[a:b].tobytes() for a, b in zip(start, end, strict=True)]
            lang = batch.column("lang").take(pa.array(found.text[owner]))
            yield pa.record_batch({"lang": lang, "piece": pa.array(pieces, pa.binary())})

    pieces = chosen.mapInArrow(split, "lang string, piece binary")
    sample = _some_of_each(pieces, LANGUAGE_WORDS).toPandas()
    if sample.empty:
        return None
    names = sorted(sample["lang"].unique())
    return ByteTagger(names).fit([bytes(p) for p in sample["piece"]], sample["lang"].map(names.index).to_numpy())


def language_of(docs: DataFrame, model: ByteTagger | None, text_col: str = "text") -> Column:
    """Struct of the language and score, from 0 to 1, of the texts of ``docs``.

    Null texts and texts without a letter, or all texts if there is no model,
    get the language ``und`` and score 0. A tie goes to the first language in
    alphabetical order.
    """
    loaded = shared(docs.sparkSession, model)
    return text_udf(lambda: partial(_identify, model=loaded()), "struct<lang:string,score:double>", SLICE)(F.col(text_col))


def lowest_score(docs: DataFrame, model: ByteTagger) -> float:
    """The least score that ``model`` gives to any of the labelled ``docs`` with a letter; 0 if there are none."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    guess = labelled.select(language_of(docs, model).alias("guess")).where(F.col("guess.lang") != UNKNOWN)
    return guess.agg(F.min("guess.score")).first()[0] or 0.0


def keep_known_languages(docs: DataFrame, min_score: float | None = None) -> DataFrame:
    """``docs`` without the rows whose language cannot be told; null languages are filled in.

    The network learns from the rows that have a language already. Texts
    without a letter go, and so do those that score under ``min_score``,
    unless the network confirms the language they have. By default that is the
    least score among labelled documents kept from training, a tenth of each
    language with at least ``HELD_FROM`` documents. Without any labelled text
    there is nothing to judge by, and all rows stay as they are.
    """
    sizes = docs.groupBy("lang").count().where(F.col("count") >= HELD_FROM).select("lang").collect()
    large = F.col("lang").isin([r.lang for r in sizes if r.lang is not None])
    held = F.coalesce(large & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) == 0), F.lit(False))
    model = train(docs.where(~held) if min_score is None else docs)
    if model is None:
        return docs
    least = lowest_score(docs.where(held), model) if min_score is None else min_score
    guess = F.col("__guess.lang")
    clear = (F.col("__guess.score") >= least) | F.coalesce(guess == F.col("lang"), F.lit(False))
    found = docs.withColumn("__guess", language_of(docs, model)).where((guess != UNKNOWN) & clear)
    return found.withColumn("lang", F.coalesce("lang", guess)).select(docs.columns)
