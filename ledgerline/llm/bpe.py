"""Byte-pair encoding and decoding with public tokenizer files.

A text is split into words by the tokenizer's own pattern, and the ids of each word are
looked up. A word without any split point can be very long (a base64 blob, a text without
spaces), so it is encoded as a tree: short pieces are encoded in parallel, and neighbours
are concatenated pairwise. Around each join a window of ids is encoded anew and widened
until its first and last ids agree with both sides. A sequence of ids is the encoding of
its text exactly if each neighbouring pair is, so the result equals that of one pass.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerline.session import read_table

# Characters of a word beyond which it is encoded as a tree.
PIECE = 4096
# Stretches between spaces remembered by a task.
REMEMBERED = 400_000
# Characters of the texts whose words are encoded together.
TOGETHER = 8_000_000
# Their stretches that a worker process remembers.
STRETCHES_REMEMBERED = 700_000
# Words handed to the library at once.
WORDS = 10_000
# Documents that a task hands on at once.
ROWS = 500
# The split that byte-level tokenizers use when their file names none.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Byte-level models write each byte as a letter: printable ones as themselves, the others as
# the letters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
BYTE_TABLE = str.maketrans(BYTE_LETTERS)
# The same letters by byte. 255 is in no UTF-8 text: it becomes the space that parts two words.
_LETTERS = np.array([ord(BYTE_LETTERS.get(b, chr(b))) for b in range(255)] + [32], dtype="<u4")
# Stands for a space that is no boundary between stretches.
_INNER_SPACE = "\0"
_LONE_SPACE = re.compile(r" (?!\S)").sub


def _spliced(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    shift = starts - np.cumsum(sizes) + sizes
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def _joined(values: pa.Array, separator: str | bytes) -> str | bytes:
    one = pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values)
    return pc.binary_join(one, pa.scalar(separator, values.type))[0].as_py()


def _cuts(sizes: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """How many parts of the given sizes come before each whole, and before the end."""
    return np.concatenate([[0], np.searchsorted(np.cumsum(sizes), np.cumsum(wholes), side="right")])


class Encoder(dict):
    """Encodes texts with a tokenizer file; also the memory of what it encoded before.

    Maps a stretch between spaces to its ids as little-endian 32-bit bytes. The patterns of
    word-level tokenizers drop white space, those of byte-level ones put a space before the
    word that follows, so both always split a text at a single space.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.words = regex.compile(patterns[0] if patterns else BYTE_LEVEL_SPLIT).findall
        self.space = "" if patterns else " "
        # White space that is not a single space between two words.
        self.uneven = re.compile(r"[\x1c-\x1f]" if patterns else r"\s |^ | (?:\s|$)").search
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        # For ASCII text these normalizers change nothing but case, as white space is dropped.
        self.lower = '"Lowercase"' in json.dumps(parts["normalizer"])
        special = [t["content"] for t in parts["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        self.definition = definition
        self.inner = None
        vocab = parts["model"]["vocab"]
        self.bulk = None
        if not patterns and not self.suffix and self.normalizer is None and all(chr(c) in vocab for c in _LETTERS[:255]):
            self.bulk = Tokenizer(self.model)
            self.bulk.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.letters = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
            self.letters[list(vocab.values())] = list(map(len, vocab))
            # Stretches encoded together before, their ids, where those of each start and how many they are.
            nothing = np.zeros(0, dtype=np.int64)
            self.past = pa.array([], pa.large_string()), np.zeros(0, dtype="<u4"), nothing, nothing

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.known.clear()
        self[stretch] = found = self.fresh(self.space + stretch)
        return found

    def fresh(self, text: str) -> bytes:
        """Ids of a text without special tokens, encoded word by word."""
        if self.normalizer is not None:
            text = text.lower() if self.lower and text.isascii() else self.normalizer.normalize_str(text)
        found = [self.known.get(word) or self.of_word(word) for word in self.words(text)]
        return found[0] if len(found) == 1 else b"".join(found)

    def of_word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            letters = word.replace(" ", BYTE_LETTERS[32])
        else:
            letters = word.encode("utf-8", "replace").decode("latin-1").translate(BYTE_TABLE)
        if len(letters) > PIECE:
            return array("I", self.tree(letters)).tobytes()
        self.known[word] = found = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return found

    def ids(self, text: str) -> bytes:
        """Ids of a text; special tokens spelled out in it get their own id."""
        if self.special is not None and self.special.search(text):
            return b"".join(
                np.array([self.tokenizer.token_to_id(part)], dtype="<u4").tobytes() if i % 2 else self.ids(part)
                for i, part in enumerate(self.special.split(text))
            )
        if self.uneven(text):
            return self.fresh(text)
        if not self.space:
            return b"".join(map(self.__getitem__, text.split()))
        first, *rest = text.split(" ")
        return self.fresh(first) + b"".join(map(self.__getitem__, rest))

    def many(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text. Byte-level tokenizers encode a word that many texts share only once."""
        groups = np.cumsum(list(map(len, texts))) // TOGETHER
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1):
            plain = [self.plain(texts[i]) for i in part]
            if any(plain):
                ids, starts, sizes, which, begins = self._together([texts[i] for i, p in zip(part, plain) if p])
                stretches = (which[a:b] for a, b in zip(begins, begins[1:]))
            for i, p in zip(part, plain):
                if p:
                    own = next(stretches)
                    yield _spliced(ids, starts[own], sizes[own])
                else:
                    yield np.frombuffer(self.ids(texts[i]), dtype="<u4")

    def plain(self, text: str) -> bool:
        """Whether ``_together`` can encode a text."""
        return bool(
            self.bulk and text and not text[0].isspace() and _INNER_SPACE not in text
            and not (self.special and self.special.search(text))
        )

    def _together(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """The different stretches of texts: their ids, where those of each start and how many they are.

        Then the stretches of all texts by number, and where each text begins among them.
        """
        # A text splits at every space before a word, so only those stay spaces for now.
        split = pc.split_pattern(pa.array([_LONE_SPACE(_INNER_SPACE, t) for t in texts], pa.large_string()), " ")
        begins = split.offsets.to_numpy()
        stretches = split.values.dictionary_encode()
        different = stretches.dictionary
        known, *past = self.past
        if len(known) > STRETCHES_REMEMBERED:
            known, *past = known[:0], *(a[:0] for a in past)
        at = pc.index_in(different, value_set=known)
        new, firsts = different.filter(at.is_null()), split.values.take(pa.array(begins[:-1]))
        ids, starts, sizes = self._of_stretches(new, firsts)
        ids, starts, sizes = map(np.concatenate, zip(past, (ids, starts + len(past[0]), sizes)))
        end = len(known) + len(new)
        self.past = pa.concat_arrays([known, new]), ids[: starts[end]], starts[:end], sizes[:end]
        place = at.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(known) + np.arange(len(new))
        which = place[stretches.indices.to_numpy()]
        which[begins[:-1]] = end + np.arange(len(texts))
        return ids, starts, sizes, which, begins

    def _of_stretches(self, different: pa.Array, firsts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different stretches, then of such that begin a text and have no space before them.

        Also returns where the ids of each stretch start and how many they are.
        """
        words = self.words(" " + _joined(different, " ").replace(_INNER_SPACE, " ")) if len(different) else []
        for first in firsts.to_pylist():
            words += self.words(first.replace(_INNER_SPACE, " "))
        characters = np.concatenate([pc.utf8_length(different).to_numpy() + 1, pc.utf8_length(firsts).to_numpy()])
        cuts = _cuts(np.fromiter(map(len, words), dtype=np.int64, count=len(words)), characters)

        coded = pa.array(words, pa.large_string()).dictionary_encode()
        ids, starts, sizes = self._of_words(coded.dictionary)
        word = coded.indices.to_numpy()
        ids = _spliced(ids, starts[word], sizes[word])
        ends = np.concatenate([[0], np.cumsum(sizes[word])])[cuts]
        return ids, ends[:-1], np.diff(ends)

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words, and where those of each word start and how many they are."""
        size = pc.binary_length(words).to_numpy()
        short = size <= PIECE
        plain, found = words.filter(pa.array(short)).cast(pa.large_binary()), []
        for i in range(0, len(plain), WORDS):
            joined = np.frombuffer(_joined(plain.slice(i, WORDS), b"\xff"), dtype=np.uint8)
            letters = _LETTERS[joined].tobytes().decode("utf-32-le")
            found.append(np.array(self.bulk.encode_batch_fast([letters], add_special_tokens=False)[0].ids, dtype="<u4"))
        found = [np.concatenate(found)] if found else [np.zeros(0, dtype="<u4")]
        cuts = _cuts(self.letters[found[0]], size[short])
        starts, sizes = np.zeros((2, len(words)), dtype=np.int64)
        starts[short], sizes[short] = cuts[:-1], np.diff(cuts)
        end = len(found[0])
        for i in np.flatnonzero(~short):
            found.append(np.frombuffer(self.of_word(words[i].as_py()), dtype="<u4"))
            starts[i], sizes[i] = end, len(found[-1])
            end += sizes[i]
        return np.concatenate(found), starts, sizes

    def _encode(self, pieces: list[str], last: bool) -> list[list[int]]:
        """Ids of byte-level pieces of one word; only the word's last piece takes the suffix."""
        inner = [e.ids for e in self.inner.encode_batch(pieces[: len(pieces) - last], add_special_tokens=False)]
        return inner + [[t.id for t in self.model.tokenize(p)] for p in pieces[len(pieces) - last:]]

    def tree(self, letters: str) -> list[int]:
        """Ids of one long word, given as byte letters, by joining the encodings of its pieces."""
        if self.inner is None:
            model = json.loads(self.definition)["model"]
            merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
            self.inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        cuts = range(0, len(letters), PIECE // 4)
        level = self._encode([letters[i: i + PIECE // 4] for i in cuts], last=True)
        while len(level) > 1:
            ends = len(level) - 1
            level = [
                self.join(level[i], level[i + 1], i + 1 == ends) if i < ends else level[i]
                for i in range(0, len(level), 2)
            ]
        return level[0]

    def join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """Ids of two neighbouring pieces of one word; ``last`` if the word ends with ``right``."""
        size = 4
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            ends = last and b == len(right)
            text = "".join(map(self.tokenizer.id_to_token, left[a:] + right[:b]))
            window = self._encode([text.removesuffix(self.suffix) if ends else text], ends)[0]
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            size *= 2


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, read on the driver and sent with each task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def process_encoder(definition: str) -> Encoder:
    """The encoder of a worker process, which keeps what it remembers from task to task."""
    return Encoder(definition)


def decoder(tokenizer: Tokenizer) -> Callable[[np.ndarray], str]:
    """Turns an array of ids into text, special tokens included.

    Equals the tokenizer's own decoding; where its file names no decoder, that is the
    tokens joined by spaces.
    """
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return lambda ids: " ".join(map(names.__getitem__, ids.tolist()))


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id long, ids array<int>, decoded string) for every row of ``docs`` (doc_id, text).

    Null and empty texts have no ids and decode to an empty text. Null and repeated ids are
    kept. One Python task encodes and decodes, so ids travel once, a few documents at a time.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(path))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        decode = decoder(encoder.tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                doc_id, text = batch.slice(i, ROWS).columns
                ids = [np.frombuffer(encoder.ids(t.as_py() or ""), dtype="<i4") for t in text]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                decoded = pa.array(map(decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([doc_id, lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, ids array<int>, decoded string"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    done = encoded_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
