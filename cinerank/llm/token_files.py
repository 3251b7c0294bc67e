"""Token ids as flat binary files for training.

``tokens-N.bin`` holds the ids of successive documents as unsigned little-endian integers, two or four
bytes each by the size of the vocabulary. ``tokens-N.offsets`` holds the 64-bit number of ids before
each document and after the last, ``tokens-N.docs`` the documents' 64-bit ids (the least integer for
null). The manifest gives each file the number of ids in all files before it, so the files read as one
array in the order of document ids. Trainers map the files into memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.lineage import written
from cinerank.llm.storage import make_folder, move, open_store, spread_files

NO_ID = np.iinfo(np.int64).min
PARTS = ("bin", "offsets", "docs")
_BATCH_IDS = 2 << 20
# Characters of the texts whose words are looked up together, and new words encoded in one go.
_RUN_CHARS, _NEW_WORDS = 4 << 20, 10_000
# Longer beginnings of texts are not remembered: a text may be a single word.
_FIRST_CHARS = 64


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering words it has met.

    The tokenizer splits before every single space that a visible character follows, around a single
    line feed and between letters and punctuation, and merges never cross a split. So a text's ids are
    those of its space-separated words in turn, and a new word with punctuation or line feeds is put
    together from parts that mostly are known. Texts with other spaces are encoded whole. Up to about
    ``max_words`` words and parts are remembered, under the text that follows a space. Parts that follow
    none, such as a text's first word, are remembered behind a line feed, which no word starts with.
    """

    # A space before white space or the end belongs to a longer run, which is not split like that.
    _OTHER_SPACE = re.compile(r" (?:\s|$)")
    # Words whose lines can be encoded one by one.
    _LINES = re.compile(r"\S+(?:\n\S+)*")
    # Punctuation that is split from the letters before it. An apostrophe may stay with letters after it.
    _MARKS = ".,;:!?*#$%&|<>"

    def __init__(self, path: str, max_words: int = 2_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_feed = self._encode("\n")
        self.words: dict[str, bytes] = {"\n": self.line_feed.tobytes()}
        self.max_words = max_words

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _split(self, word: str) -> list[str]:
        """The parts of a word as they are remembered: lines, and the marks behind a line's letters."""
        parts = []
        for number, line in enumerate(word.split("\n")):
            if number:
                parts.append("\n")
                line = f"\n{line}"
            letters = line.rstrip(self._MARKS)
            if letters != line and letters.lstrip("\n").isalpha():
                parts += [letters, f"\n{line[len(letters):]}"]
            else:
                parts.append(line)
        return parts[2:] if word[0] == "\n" else parts

    def _learn(self, words: set[str]) -> None:
        """Remembers ``words``. New parts are encoded many in one go, between line feeds."""
        known, split, new = self.words, {}, set()
        for word in words:
            if word.isalpha():
                new.add(word)
            elif self._LINES.fullmatch(word.removeprefix("\n")):
                split[word] = parts = self._split(word)
                new.update(parts)
            else:
                known[word] = self._encode(word[1:] if word[0] == "\n" else f" {word}").tobytes()
        unknown = list(new.difference(known))
        for first in range(0, len(unknown), _NEW_WORDS):
            some = unknown[first:first + _NEW_WORDS]
            ids = self._encode("\n".join([part[1:] if part[0] == "\n" else f" {part}" for part in some]))
            ends = np.append(np.flatnonzero(ids == self.line_feed[0]), len(ids)) * self.dtype.itemsize
            data, start = ids.tobytes(), 0
            for part, end in zip(some, ends.tolist(), strict=True):
                known[part] = data[start:end]
                start = end + self.dtype.itemsize
        for word, parts in split.items():
            if len(parts) > 1:
                known[word] = b"".join([known[part] for part in parts])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as they stand in a token file."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as they stand in a token file."""
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= _RUN_CHARS or end == len(texts):
                yield from self._encode_run(texts[start:end])
                start, chars = end, 0

    def _encode_run(self, texts: list[str]) -> Iterator[bytes]:
        """:meth:`encode_all` for texts that fit in memory together: each different word is looked up once."""
        whole = [self._OTHER_SPACE.search(text) is not None for text in texts]
        halves = [("", "", "") if odd else text.partition(" ") for odd, text in zip(whole, texts)]
        firsts = [f"\n{first}" if first else "" for first, _, _ in halves]
        # A text without a space has no words after its first: null, as an empty text would split into one word.
        split = pc.split_pattern(pa.array([rest if space else None for _, space, rest in halves], pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        words, at = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()

        used = {*words, *(first for first in firsts if 0 < len(first) <= _FIRST_CHARS)}
        new = used.difference(self.words)
        if new:
            if len(self.words) + len(new) > self.max_words:
                self.words = {"\n": self.line_feed.tobytes()}
                new = used
            self._learn(new)
        known = [self.words[word] for word in words]
        size = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        begin, n_ids = (np.cumsum(size) - size)[at], size[at]
        ends = np.cumsum(n_ids)
        places = np.repeat(begin - ends + n_ids, n_ids) + np.arange(n_ids.sum())
        ids = np.frombuffer(b"".join(known), self.dtype)[places]
        n_words = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(n_words))].tolist()
        for text, odd, first, low, high in zip(texts, whole, firsts, bounds, bounds[1:]):
            if odd:
                yield self._encode(text).tobytes()
            else:
                start = self.words.get(first) if first else b""
                yield (self._encode(first[1:]).tobytes() if start is None else start) + ids[low:high].tobytes()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder per Python process; Spark reuses processes, and so the words they know."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Writes the ids of all ``docs``, each followed by ``end_id``, in ascending id order (null
    first); returns the manifest. A null text has no ids but the end. ``folder`` must be new or empty,
    in shared storage."""
    make_folder(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, (store, root) = load_encoder(tokenizer_path), open_store(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        end = np.array([end_id], encoder.dtype).tobytes()
        outs, n_docs, n_ids = [], 0, 0
        for batch in batches:
            if len(batch) and not outs:
                outs = [store.open_output_stream(f"{root}/{attempt}.{kind}") for kind in PARTS]
            for doc_id, text_ids in zip(batch["id"], encoder.encode_all(batch["text"].tolist())):
                ids = text_ids + end
                outs[0].write(ids)
                outs[1].write(np.array([n_ids], "<i8").tobytes())
                outs[2].write(np.array([NO_ID if pd.isna(doc_id) else doc_id], "<i8").tobytes())
                n_docs, n_ids = n_docs + 1, n_ids + len(ids) // encoder.dtype.itemsize
        if outs:
            outs[1].write(np.array([n_ids], "<i8").tobytes())
            for out in outs:
                out.close()
            yield pd.DataFrame([(part, attempt, encoder.dtype.str, n_docs, n_ids)], columns=["part", "attempt", "dtype", "docs", "ids"])

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for kind in PARTS:
                    move(folder, f"{row.attempt}.{kind}", f"{row.file}.{kind}")
            yield batch.drop(columns="attempt")

    text = F.coalesce(F.col(text_col), F.lit(""))
    in_order = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).sort("id", F.xxhash64("text"))
    parts = written(in_order.mapInPandas(write, "part int, attempt string, dtype string, docs long, ids long"), "token-files")
    # One row per file, so its window is small whatever the corpus holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    named = parts.select("attempt", F.format_string("tokens-%05d", "part").alias("file"), "dtype", "docs", "ids",
                         F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    named.mapInPandas(commit, "file string, dtype string, docs long, ids long, start long").write.parquet(f"{folder}/_manifest")
    return docs.sparkSession.read.parquet(f"{folder}/_manifest")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory where the store is a mounted folder, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(path).read_buffer(), dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in ``folder``'s manifest: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, offsets, docs = (_mapped(store, f"{root}/{row.file}.{kind}", dtype)
                                      for kind, dtype in zip(PARTS, (row.dtype, "<i8", "<i8")))
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BATCH_IDS)) - 1)
                    last = min(last, len(docs))
                    yield pd.DataFrame({
                        "doc_id": pd.array(docs[first:last], "Int64").copy(),
                        "start": row.start + offsets[first:last],
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[first:last], offsets[first + 1:last + 1])],
                    }).assign(doc_id=lambda d: d["doc_id"].mask(d["doc_id"] == NO_ID))
                    first = last

    return spread_files(spark.read.parquet(f"{folder}/_manifest")).mapInPandas(read, "doc_id long, start long, ids binary")
