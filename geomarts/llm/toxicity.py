"""Toxicity scores from a small bidirectional GRU with attention pooling, written and trained in numpy.

A word enters the network as an embedding of the word and the mean embedding of its
character 4-grams, so inflected and unseen forms are recognised. Embeddings are given to
the words and grams whose share of texts differs most between the classes. Texts are read in
overlapping windows; a text is as toxic as its most toxic window. Training follows the
same rule: labels belong to whole texts, and each text learns from its highest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import read_table

#: Words in a window, and from the start of one to the next; neighbours share half their words.
WINDOW, STEP = 32, 16
#: Most words and character 4-grams with an embedding, values in each, and state size in each direction.
KNOWN, EMBEDDING, STATE = 2048, 4, 8
#: Most labelled texts from which the network learns, not toxic and toxic, and passes over them.
MOST_TEXTS, EPOCHS = (2400, 800), 16
#: Characters of the longest text to learn from, so that the training texts have a size bound. Every text is scored whole.
LONGEST_TEXT = 200_000
#: Passes before which each text's highest window is chosen anew.
CHOOSE = (3, 6, 10)
#: Characters of text that are scored together.
TEXT_AT_ONCE = 1_000_000

_EDGES = ".,;:!?\"'()[]{}*#%&$|<>-"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Vocabulary:
    """The distinct words of some texts, with hashes of each word and its character 4-grams. Row 0 stands for no word."""

    def __init__(self, texts: list[str]):
        split = [t.lower().split() for t in texts]
        rows = {w: i for i, w in enumerate(dict.fromkeys(chain([" "], chain.from_iterable(split))))}
        self.texts = [np.fromiter(map(rows.__getitem__, words), np.int32, len(words)) for words in split]
        self.spelled = list(rows)
        plain = [w.strip(_EDGES) for w in rows]
        points = np.frombuffer("".join(f"^{w}$  " for w in plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        starts = np.cumsum(sizes + 4) - sizes - 4
        with np.errstate(over="ignore"):
            mixed = (points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            grams = mixed.copy()
            for k in range(1, 4):
                grams[:-k] = grams[:-k] * np.uint64(31) + mixed[k:]
            # Every word has a gram at least: the padding fills that of the shortest.
            counts = np.maximum(sizes - 1, 1)
            self.firsts, self.of = np.cumsum(counts) - counts, np.repeat(np.arange(len(plain)), counts)
            place = np.arange(len(self.of)) - self.firsts[self.of]
            self.grams = grams[starts[self.of] + place]
            self.words = np.add.reduceat((self.grams ^ (self.grams >> np.uint64(29))) * (2 * place + 1).astype(np.uint64) ** np.uint64(3), self.firsts)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows of all texts as rows of words, and the text that each belongs to; each text has at least one."""
        many = [max(1, -(-(len(t) - WINDOW + STEP) // STEP)) for t in self.texts]
        padded = np.zeros(sum((m - 1) * STEP + WINDOW for m in many), np.int32)
        starts, at = [], 0
        for text, m in zip(self.texts, many, strict=True):
            padded[at : at + len(text)] = text
            starts.append(at + STEP * np.arange(m))
            at += (m - 1) * STEP + WINDOW
        rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[np.concatenate(starts)] if starts else np.zeros((0, WINDOW), np.int32)
        return rows, np.repeat(np.arange(len(many)), many)


class Network:
    """The weights, the forward pass, and the gradients of the windows' log loss."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        # The hashes of the known words and grams, in order. Row 0 of the embeddings is for all others and stays zero.
        self.known = {"words": np.array([], np.uint64), "grams": np.array([], np.uint64)}
        self.weights = {k: np.zeros((1, EMBEDDING), np.float32) for k in self.known}
        for d in ("ahead", "back"):
            self.weights |= {f"{d}_in": small(2 * EMBEDDING, 3 * STATE), f"{d}_gates": small(STATE, 2 * STATE), f"{d}_new": small(STATE, STATE), f"{d}_bias": np.zeros(3 * STATE, np.float32)}
        # For each direction, how much a state attracts attention and how much it says for toxicity.
        self.weights |= {"pool": small(2 * STATE, 2), "bias": np.zeros(1, np.float32)}

    def rows(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The embedding of each word and of each of its grams, and how many of its grams are known."""
        found = []
        for name, known in self.known.items():
            hashes = getattr(vocabulary, name)
            at = np.searchsorted(known, hashes)
            found.append(np.where(known[np.minimum(at, len(known) - 1)] == hashes, at + 1, 0) if len(known) else np.zeros(len(hashes), np.int64))
        return *found, np.maximum(np.add.reduceat(found[1] > 0, vocabulary.firsts, dtype=np.int64), 1)

    def inputs(self, vocabulary: Vocabulary) -> np.ndarray:
        words, grams, counts = self.rows(vocabulary)
        means = np.add.reduceat(self.weights["grams"][grams], vocabulary.firsts) / counts[:, None].astype(np.float32)
        return np.concatenate([self.weights["words"][words], means], axis=1)

    def run(self, inputs: np.ndarray, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The logit of each window (rows of indices into ``inputs``); ``keep`` collects what :meth:`gradients` needs."""
        w, n = self.weights, len(rows)
        says = np.zeros((n, WINDOW, 2), np.float32)
        for d, (name, order) in enumerate((("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1)))):
            known = inputs @ w[f"{name}_in"] + w[f"{name}_bias"]
            h, pool = np.zeros((n, STATE), np.float32), w["pool"][d * STATE : (d + 1) * STATE]
            for t in order:
                x = known[rows[:, t]]
                gates = _sigmoid(x[:, : 2 * STATE] + h @ w[f"{name}_gates"])
                update, reset = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(x[:, 2 * STATE :] + (reset * h) @ w[f"{name}_new"])
                if keep is not None:
                    keep.append((name, d, t, h, update, reset, new))
                h = h + update * (new - h)
                says[:, t] += h @ pool
        attention = np.where(rows > 0, says[:, :, 0], -30)
        attention = np.exp(attention - attention.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        if keep is not None:
            keep.append((attention, says[:, :, 1]))
        return (attention * says[:, :, 1]).sum(axis=1) + w["bias"]

    def logits(self, vocabulary: Vocabulary, rows: np.ndarray) -> np.ndarray:
        """The logits of any number of windows, some thousands at a time."""
        inputs = self.inputs(vocabulary)
        return np.concatenate([self.run(inputs, rows[i : i + 4096]) for i in range(0, len(rows), 4096)])

    def gradients(self, vocabulary: Vocabulary, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, keep, inputs = self.weights, [], self.inputs(vocabulary)
        logit = self.run(inputs, rows, keep)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        error = ((_sigmoid(logit) - labels) / len(rows)).astype(np.float32)
        out["bias"][0] = error.sum()
        attention, value = keep.pop()
        mean = (attention * value).sum(axis=1, keepdims=True)
        said = np.stack([attention * (value - mean), attention], axis=2) * error[:, None, None]
        to_inputs, dh, last = np.zeros_like(inputs), None, None
        for name, d, t, h, update, reset, new in reversed(keep):
            if name != last:
                dh, last = np.zeros_like(h), name
            part = slice(d * STATE, (d + 1) * STATE)
            after = h + update * (new - h)
            out["pool"][part] += after.T @ said[:, t]
            dh = dh + said[:, t] @ w["pool"][part].T
            d_new = dh * update * (1 - new**2)
            d_reset_h = d_new @ w[f"{name}_new"].T
            d_gates = np.concatenate([dh * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)], axis=1)
            out[f"{name}_new"] += (reset * h).T @ d_new
            out[f"{name}_gates"] += h.T @ d_gates
            dx = np.concatenate([d_gates, d_new], axis=1)
            out[f"{name}_bias"] += dx.sum(axis=0)
            out[f"{name}_in"] += inputs[rows[:, t]].T @ dx
            np.add.at(to_inputs, rows[:, t], dx @ w[f"{name}_in"].T)
            dh = dh * (1 - update) + d_reset_h * reset + d_gates @ w[f"{name}_gates"].T
        words, grams, counts = self.rows(vocabulary)
        np.add.at(out["words"], words, to_inputs[:, :EMBEDDING])
        known = np.flatnonzero(grams)
        np.add.at(out["grams"], grams[known], (to_inputs[:, EMBEDDING:] / counts[:, None])[vocabulary.of[known]])
        out["words"][0] = out["grams"][0] = 0
        return out

    def start_from(self, vocabulary: Vocabulary, labels: np.ndarray) -> None:
        """Choose the known words and grams, and set their first value to how much more often toxic texts have them."""
        bad, good = max((labels == 1).sum(), 1), max((labels == 0).sum(), 1)
        grams_of = np.append(vocabulary.firsts, len(vocabulary.of))
        for name in self.known:
            seen = []
            for text in vocabulary.texts:
                rows = np.unique(text)
                if name == "grams":
                    many = grams_of[rows + 1] - grams_of[rows]
                    rows = np.repeat(grams_of[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())
                seen.append(np.unique(getattr(vocabulary, name)[rows]))
            hashes, at = np.unique(np.concatenate(seen), return_inverse=True)
            toxic = np.bincount(at, np.repeat(labels, list(map(len, seen))), len(hashes))
            clean = np.bincount(at, minlength=len(hashes)) - toxic
            share = (toxic + clean) / (bad + good)
            apart = np.abs(toxic / bad - clean / good) / np.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
            best = np.sort(np.argsort(-apart, kind="stable")[: min(KNOWN, (apart >= 3.5).sum())])
            self.known[name] = hashes[best]
            weights = np.zeros((len(best) + 1, EMBEDDING), np.float32)
            weights[1:, 0] = np.clip(np.log((toxic[best] + 1) / (clean[best] + 1) * good / bad), -4, 4)
            self.weights[name] = weights

    def learn(self, texts: list[str], labels: np.ndarray, rate: float = 0.01) -> None:
        """Adam over the highest window of each text, chosen anew in each pass."""
        vocabulary = Vocabulary(texts)
        self.start_from(vocabulary, labels)
        rows, of = vocabulary.windows()
        first = np.flatnonzero(np.diff(of, prepend=-1))
        # Before the network can tell, the window with the most telling word is the highest.
        score = self.inputs(vocabulary)[:, [0, EMBEDDING]].sum(axis=1)[rows].max(axis=1)
        mean, square, step = {}, {}, 0
        order = np.random.default_rng(1).permutation(len(first))
        for epoch in range(EPOCHS):
            if epoch in CHOOSE:
                score = self.logits(vocabulary, rows)
            if epoch in (0, *CHOOSE):
                top = rows[[a + int(np.argmax(score[a:b])) for a, b in zip(first, [*first[1:], len(rows)], strict=True)]]
                spelled = [" ".join(vocabulary.spelled[i] for i in row if i) for row in top]
                batches = [(Vocabulary([spelled[i] for i in some]), labels[some]) for some in np.array_split(order, max(1, len(order) // 128))]
            for some, known in batches:
                step += 1
                for k, g in self.gradients(some, some.windows()[0], known).items():
                    g = g + 2e-5 * self.weights[k]
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The score of each whole text, from 0 to 1."""
        vocabulary = Vocabulary(texts)
        rows, of = vocabulary.windows()
        return _sigmoid(np.maximum.reduceat(self.logits(vocabulary, rows), np.flatnonzero(np.diff(of, prepend=-1)))).astype(float)


def _in_turns(texts: pd.Series) -> Iterator[list[str]]:
    turn, size = [], 0
    for text in texts:
        turn.append(text or "")
        size += len(turn[-1])
        if size >= TEXT_AT_ONCE:
            yield turn
            turn, size = [], 0
    if turn:
        yield turn


def held_out(doc_id: Column) -> Column:
    """True for the third of ids that never takes part in training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def learned_network(docs: DataFrame, labels: DataFrame, most_texts: tuple[int, int] = MOST_TEXTS) -> Network:
    """A network trained on labelled documents that are not held out.

    It learns from at most ``most_texts`` that are not toxic and toxic: those with the
    smallest hashes of their ids, so reruns learn the same, but for texts longer than
    ``LONGEST_TEXT``. Only these few ids are chosen first and sent to where the texts are.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic", F.xxhash64("doc_id").alias("_at"))
    chosen = [usable.where(F.col("toxic") == label).orderBy("_at", "doc_id").limit(most) for label, most in enumerate(most_texts)]
    short = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_TEXT)
    sample = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("_at", "text", "toxic").collect()
    sample.sort(key=lambda row: (row["_at"], row["text"] or ""))
    network = Network()
    if sample:
        network.learn([row["text"] or "" for row in sample], np.array([row["toxic"] for row in sample], np.float32))
    return network


def toxicity(network: Network, text: Column) -> Column:
    """The toxicity score of a text column; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([network.scores(turn) for turn in _in_turns(texts)]) if len(texts) else [], dtype=float)

    return score(text)


def without_toxic(docs: DataFrame, network: Network, limit: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more."""
    return docs.where(toxicity(network, F.col(text_col)) < limit)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, from a network trained on the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    network = learned_network(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
