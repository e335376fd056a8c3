"""Byte-pair encoding by speculation: propose tokens greedily, verify them, merge only where that fails.

For each new word a greedy longest match proposes tokens. A token sequence is what
the merges give if and only if each token is what its own characters merge to and no
merge crosses the border of two neighbours before both are complete. The first is
known for the vocabulary; the second is tested for all neighbours of many words at
once in numpy. Only words that fail go through the merges, side by side, each in its
own order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm.common import read_table

#: White space as the tokenizer's normalizer sees it (Unicode property White_Space).
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Characters at which str.split() also splits, though they are not white space here.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Latin letters beyond ASCII whose lower case is one letter of the same range. U+0130 becomes two characters, and some
#: capitals, such as U+018F, become letters further on.
_LETTERS = "".join(c for c in map(chr, range(0xC0, 0x250)) if c not in "\u00d7\u00f7" and len(c.lower()) == 1 and c.lower() < "\u0250")
#: Words of these letters, ASCII letters, digits and signs.
_LATIN = re.compile(f"[!-~{_LETTERS}]+")
#: Their pieces in lower case: contractions, letters, single digits, the rest.
_LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u024f]+|[0-9]|[^\na-z0-9\u00df-\u00f6\u00f8-\u024f]+")

#: White-space separated words whose tokens a worker remembers, and the longest to remember.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 60
#: Lengths up to which pieces are merged side by side in one table; a longer one is merged by itself with a heap.
WIDTHS = (8, 16, 32, 64)
#: Stands for the end of a piece; no piece has it.
END = "\n"
#: Characters of text that are encoded together.
TEXT_AT_ONCE = 1_000_000


class Merges:
    """The vocabulary and merge table of a BPE model, with tests of neighbouring tokens in numpy."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocab, self.suffix = vocab, suffix
        n = max(vocab.values()) + 1
        left, right = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        self.formed = np.full(n, -1, np.int64)
        self.merge: dict[int, int] = {}
        self.made = [vocab[a + b] for a, b in merges]
        self.made_by = np.array(self.made, np.int64)
        for rank, ((a, b), made) in enumerate(zip(merges, self.made, strict=True)):
            self.merge[vocab[a] << 32 | vocab[b]] = rank
            left[made], right[made], self.formed[made] = vocab[a], vocab[b], rank
        self.left, self.right = left, right
        keys = np.array(list(self.merge), np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array(list(self.merge.values()), np.int64)[order]
        # Tokens as they stand in a text whose pieces end with END, and their lengths there.
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.sizes = np.zeros(n, np.int64)
        for token, i in vocab.items():
            stem = token.removesuffix(suffix)
            written = stem + END if stem and stem != token else token
            self.matcher.add_word(written, i)
            self.sizes[i] = len(written)
        self.matcher.make_automaton()
        letters = {c for token in vocab for c in token}
        self.inner, self.final = (np.full(ord(max(letters)) + 2, -1, np.int64) for _ in range(2))
        for c in letters:
            self.inner[ord(c)], self.final[ord(c)] = vocab.get(c, -1), vocab.get(c + suffix, -1)
        self.whole = self._whole_tokens()

    def _whole_tokens(self) -> np.ndarray:
        """Which tokens are what their own characters merge to."""
        whole = np.ones(len(self.formed), bool)
        made = np.flatnonzero(self.formed >= 0)
        whole[made] = self.fit(self.left[made], self.right[made], self.formed[made])
        for t in made[np.argsort(self.formed[made])]:
            whole[t] &= whole[self.left[t]] and whole[self.right[t]]
        return whole

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or a number above all ranks."""
        keys = (a << 32) | b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], np.iinfo(np.int64).max)

    def fit(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbours, whether no merge joins parts of both (before rank ``until``).

        Merging is followed backwards: of the two parts that touch at the border, the
        one formed later is taken apart, and each pair of parts met on the way is looked
        up. Of equal merges the leftmost comes first, so a part on the left is gone at
        its own merge's rank while one on the right is still there.
        """
        a, b = a.copy(), b.copy()
        top = np.iinfo(np.int64).max
        a_ends = np.full(len(a), top) if until is None else until.copy()
        b_ends = np.full(len(a), top) if until is None else until - 1
        fits, going = np.ones(len(a), bool), np.arange(len(a))
        while len(going):
            x, y = a[going], b[going]
            rank = self.rank(x, y)
            crossed = (rank < a_ends[going]) & (rank <= b_ends[going]) & (rank < top)
            fits[going[crossed]] = False
            fx, fy = self.formed[x], self.formed[y]
            more = ~crossed & (np.maximum(fx, fy) >= 0)
            take_left = more & (fx >= fy)
            take_right = more & (fx < fy)
            i, j = going[take_left], going[take_right]
            a_ends[i], a[i] = fx[take_left], self.right[x[take_left]]
            b_ends[j], b[j] = fy[take_right], self.left[y[take_right]]
            going = going[more]
        return fits

    def propose(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedy longest matches in all pieces: the tokens, the piece of each, and which pieces they don't cover.

        The end of a piece counts as part of its last character.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        matches = self.matcher.iter_long(END.join([*pieces, ""]))
        ends, tokens = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        of = np.searchsorted(np.cumsum(sizes), ends, side="right")
        covered = np.bincount(of, self.sizes[tokens], len(pieces))
        return tokens, of, covered != (sizes if self.suffix else sizes - 1)

    def merged(self, piece: str) -> list[int]:
        """Tokens of a piece by applying the merges in order of rank, leftmost first."""
        ids = [t for c in [*piece[:-1], piece[-1] + self.suffix] if (t := self.vocab.get(c)) is not None]
        n, rank_of, none = len(ids), self.merge.get, len(self.made)
        ranks = [rank_of(a << 32 | b, none) for a, b in pairwise(ids)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank < none]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue
            made, ids[j], after[i] = self.made[rank], -1, after[j]
            ids[i] = made
            if after[i] < n:
                before[after[i]] = i
                if (new := rank_of(made << 32 | ids[after[i]])) is not None:
                    heapq.heappush(heap, (new, i))
            if before[i] >= 0 and (new := rank_of(ids[before[i]] << 32 | made)) is not None:
                heapq.heappush(heap, (new, before[i]))
        return [t for t in ids if t >= 0]

    def merged_together(self, pieces: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`merged`, for pieces of up to ``width`` characters: all tokens, and how many each piece has.

        Each piece is a row. A step makes the next merge of every row that has one left.
        The last column stands for what lies before and after a piece and matches nothing.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.minimum(codes, len(self.inner) - 1)
        found, last = self.inner[codes], np.cumsum(sizes) - 1
        found[last] = self.final[codes[last]]
        of = np.repeat(np.arange(len(pieces)), sizes)[found >= 0]
        found = found[found >= 0]
        sizes = np.bincount(of, minlength=len(pieces))
        column = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

        none = np.iinfo(np.int64).max
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        ids[of, column] = found
        ranks = np.full(ids.shape, none)
        ranks[of, column] = self.rank(found, ids[of, column + 1])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(pieces), 1))
        before = np.tile(np.arange(-1, width) % (width + 1), (len(pieces), 1))
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            rank = ranks[rows, at]
            rows, at, rank = rows[rank < none], at[rank < none], rank[rank < none]
            made, gone = self.made_by[rank], after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone], ranks[rows, gone] = made, -1, none
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self.rank(made, ids[rows, following])
            ranks[rows, previous] = self.rank(ids[rows, previous], made)
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
        """The tokens of all pieces, how many each piece has, and how many pieces had to be merged."""
        flat, of, failed = self.propose(pieces)
        failed[of[~self.whole[flat]]] = True
        inside = np.flatnonzero((of[1:] == of[:-1]) & ~failed[of[1:]])
        failed[of[inside[~self.fit(flat[inside], flat[inside + 1])]]] = True
        right = ~failed[of]
        tokens, owners = [flat[right]], [of[right]]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for shortest, width in pairwise((-1, *WIDTHS)):
            some = np.flatnonzero(failed & (sizes > shortest) & (sizes <= width))
            found, counts = self.merged_together([pieces[i] for i in some], width)
            tokens.append(found)
            owners.append(np.repeat(some, counts))
        for i in np.flatnonzero(failed & (sizes > WIDTHS[-1])):
            tokens.append(np.array(self.merged(pieces[i]), np.int64))
            owners.append(np.full(len(tokens[-1]), i))
        owner = np.concatenate(owners)
        ids = np.concatenate(tokens)[np.argsort(owner, kind="stable")]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(pieces)), int(failed.sum())


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens never cross white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        names = [""] * (max([*model["vocab"].values(), *self.added.values()]) + 1)
        for token, i in chain(model["vocab"].items(), self.added.items()):
            names[i] = token
        self.names = np.array(names, object)
        self.numbers = np.array([str(i) for i in range(len(names))], object)
        # The vocabulary writes each byte of UTF-8 as one character.
        self.letters = {c: "".join(p for p, _ in self.split(chr(c))) for c in range(0xC0, 0x250)}
        self.known: dict[str, bytes] = {}

    def pieces(self, word: str) -> list[str | int]:
        """What is encoded on its own in a word: pieces in the vocabulary's alphabet, and ids of added tokens."""
        out: list[str | int] = []
        for part in self.at_added.split(word) if self.at_added else [word]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                out += [p for p, _ in self.split(self.normalize(part))]
        return out

    def learn_latin(self, words: list[str]) -> dict[str, bytes]:
        """As :meth:`learn`, for words of plain Latin letters; their pieces cover them whole."""
        pieces = _LATIN_PIECES.findall(END.join(words).lower())
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ids, counts, _ = self.merges.encode([p if p.isascii() else p.translate(self.letters) for p in pieces])
        ends = 4 * np.cumsum(counts)[np.searchsorted(piece_ends, word_ends)]
        coded = ids.tobytes()
        return {w: coded[a:b] for w, (a, b) in zip(words, pairwise([0, *ends.tolist()]), strict=True)}

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The tokens of new words, as the bytes of 32-bit integers."""
        latin = [w for w in words if _LATIN.fullmatch(w) and "<|" not in w]
        known = self.learn_latin(latin) if latin else {}
        others = list(words.difference(known))
        split = [self.pieces(w) for w in others]
        pieces = list({p for parts in split for p in parts if isinstance(p, str)})
        ids, counts, _ = self.merges.encode(pieces)
        tokens = {p: found.tobytes() for p, found in zip(pieces, np.split(ids, np.cumsum(counts)[:-1]), strict=bool(pieces))}
        tokens |= {i: array("i", [i]).tobytes() for i in self.added.values()}
        return known | {w: b"".join([tokens[p] for p in parts]) for w, parts in zip(others, split, strict=True)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [_SPACES.split(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            # Frequent words come early, so the older half is worth keeping.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
            new = set(chain.from_iterable(split)).difference(self.known)
        self.known.update(self.learn(new))
        coded = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for w in new:
            if len(w) > REMEMBERED_LENGTH:
                del self.known[w]
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text; without a decoder of its own the file's tokens are joined by spaces."""
        return " ".join(self.names[ids].tolist())


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(path)


def _in_turns(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about :data:`TEXT_AT_ONCE` characters; none is cut."""
    turn, size = [], 0
    for text in texts:
        turn.append(text or "")
        size += len(turn[-1])
        if size >= TEXT_AT_ONCE:
            yield turn
            turn, size = [], 0
    if turn:
        yield turn


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in an array column ``to``.

    The ids are those that the ``tokenizers`` library gives without special tokens
    around the text. A null or empty text has none. The file at ``tokenizer_path`` is
    read by the tasks and must exist on every worker.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        coder = encoder(tokenizer_path)
        coded = [ids for turn in _in_turns(t.as_py() for t in texts) for ids in coder.encode(turn)]
        ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
        values = np.concatenate(coded) if coded else np.array([], np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))

    # Spark would encode again for each use of a deterministic function's result.
    return docs.withColumn(to, ids.asNondeterministic()(F.col(text_col)))


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids, special tokens included, in a column ``to``; null ids give an empty text."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        coder = encoder(tokenizer_path)
        values = ids.values.to_numpy(zero_copy_only=False)
        ends, null = ids.offsets.to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(["" if none else coder.decode(values[a:b]) for a, b, none in zip(ends[:-1], ends[1:], null, strict=True)], pa.string())

    return encoded.withColumn(to, text(F.col(ids_col)))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text", to: str = "trip") -> DataFrame:
    """``docs`` with digests of each text's token ids and of the text they decode to, in a struct column ``to``.

    Its fields are ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one space)
    and ``decoded_sha256``. Encoding and decoding go as in :func:`encode` and
    :func:`decode`, but a task holds the tokens of few texts at a time and returns none.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        coder = encoder(tokenizer_path)
        coded = (ids for turn in _in_turns(t.as_py() for t in texts) for ids in coder.encode(turn))
        rows = [(len(ids), _sha256(" ".join(coder.numbers[ids].tolist())), _sha256(coder.decode(ids))) for ids in coded]
        counts, of_ids, of_texts = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(to, digests.asNondeterministic()(F.col(text_col)))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare tokenizer versions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, tokenizer_file()).select("doc_id", "trip.*")
