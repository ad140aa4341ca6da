"""Token ids of documents in compact binary files with access to single documents.

A token store is a folder with three Parquet tables:

* ``dictionary``: one row, the zstandard dictionary shared by all documents, its hash, and the
  ``width`` of an id in bytes;
* ``blocks``: about a megabyte of documents a row, in ascending ``doc_id`` order.
  ``payload`` holds one zstandard frame per document, one after the other; ``offsets``
  says where each begins, ``doc_ids`` and ``n_tokens`` whose it is and how long.  Blocks
  are numbered within the ``part`` that one task wrote;
* ``parts``: the position of each part's first token in the whole sequence.

A frame holds the ids as little-endian unsigned numbers of 2 bytes, or of 4 for
vocabularies over 65,536.  To read one document, find its block by ``first_id`` and
``last_id`` and decompress its frame alone.  Spark writes the tables, so a lost executor
leaves no half-written file, and any store that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from casebook.llm.storage import remembered
from casebook.session import fresh_folder

END_ID = 2
BLOCK_BYTES = 1 << 20
LEVEL = 3
# The dictionary is trained on this many documents, those with the smallest id hashes.
DICTIONARY_DOCUMENTS = 500
DICTIONARY_BYTES = 1 << 16
# Characters of text whose words are looked up together, and words that the tokenizer takes in one call.
TEXT_AT_ONCE = 1 << 22
WORDS_AT_ONCE = 10_000
# What a worker process remembers of words and their ids; about half a million words.
REMEMBERED_BYTES = 1 << 24

BLOCKS = ("part int, block int, first_id long, last_id long, tokens_before long, dictionary string, "
          "doc_ids array<long>, n_tokens array<long>, offsets array<long>, payload binary")


# How byte-level tokenizers write each byte as a character: printable ones as themselves,
# the others as the characters from 256 on.  The space stays, to part words.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARACTERS = "".join(chr(b if b in _PRINTABLE or b == 32 else 256 + _OTHERS.index(b)) for b in range(256))

# Latin letters with a lower case of one letter; punctuation without the apostrophe, which may
# begin a contraction.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]+"
_PUNCTUATION = string.punctuation.replace("'", "")


def _loaded(tokenizer_path: str) -> tuple[Tokenizer, dict]:
    """The tokenizer of a file, and room to remember its words.  A worker process keeps the last
    one, as loading takes long."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    kept = remembered("tokenizer")
    if (found := kept.get(definition)) is None:
        kept.clear()
        found = kept[definition] = Tokenizer.from_str(definition), {}
    return found


def _word_encoder(tokenizer: Tokenizer, memory: dict, width: str) -> Callable[[pa.Array], pa.Array]:
    """A function from words to their serialized ids.

    Most words are Latin letters, perhaps with punctuation after them.  The tokenizer's
    normalizer and splitter would only lower-case and part these, which is done here for all
    words together; its merge model then gets each distinct part once.  ``memory`` holds the parts
    met before.
    """
    nothing = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = WhitespaceSplit()
    # Parts hold no digits, so one between them shows where the ids of each end.
    (mark,) = merges.encode("0", add_special_tokens=False).ids

    def merged(texts: pa.Array) -> pa.Array:
        written = " 0 ".join(texts.to_pylist())
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = np.array(merges.encode_batch_fast([written], add_special_tokens=False)[0].ids, width)
        marks = np.flatnonzero(ids == mark)
        ids = np.delete(ids, marks)
        ends = np.concatenate(([0], marks - np.arange(len(marks)), [len(ids)])).astype(np.int64) * ids.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def parts(texts: pa.Array) -> pa.Array:
        known, ids = memory.get("parts", nothing)
        place = pc.index_in(texts, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        missing = place < 0
        place[missing] = len(known) + np.arange(missing.sum())
        new = texts.filter(pa.array(missing))
        known = pa.concat_arrays([known, new])
        ids = pa.concat_arrays([ids, *(merged(new[i:i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE))])
        found = ids.take(pa.array(place))
        # Once there is no room for more, begin again with the latest parts.
        for kept in ((known, ids), (texts, found)):
            if sum(a.nbytes for a in kept) <= REMEMBERED_BYTES:
                memory["parts"] = kept
                break
        return found

    def encode(words: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(words, f"^{_LETTERS}[{re.escape(_PUNCTUATION)}]*$")
        lower = pc.utf8_lower(words.filter(plain))
        both = pa.concat_arrays([pc.utf8_rtrim(lower, _PUNCTUATION), pc.replace_substring_regex(lower, f"^{_LETTERS}", "")]).dictionary_encode()
        ids = parts(both.dictionary).take(both.indices)
        ids = pc.binary_join_element_wise(ids[:len(lower)], ids[len(lower):], pa.scalar(b"", pa.large_binary()))
        others = tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        ids = pa.concat_arrays([ids, pa.array([np.array(e.ids, width).tobytes() for e in others], pa.large_binary())])
        # Plain words came first; back to the order of the words.
        return ids.take(pa.array(np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))))

    return encode


def encoder(tokenizer_path: str, by_word: bool, end_id: int | None) -> Callable[[Iterable[str | None]], Iterator[bytes]]:
    """A function from texts to the serialized ids of each; NULL counts as an empty text.

    ``by_word`` is for byte-level tokenizers that lower-case, drop white space and part
    letters from punctuation: each distinct word of many texts is then encoded once.  The ids
    are the same.
    """
    tokenizer, memory = _loaded(tokenizer_path)
    width = "<u2" if tokenizer.get_vocab_size(with_added_tokens=True) <= 65_536 else "<u4"
    end = b"" if end_id is None else np.array([end_id], width).tobytes()
    word_ids = _word_encoder(tokenizer, memory, width) if by_word else None

    def together(texts: list[str]) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        distinct = words.flatten().dictionary_encode()
        ids = word_ids(distinct.dictionary).take(distinct.indices)
        for joined in pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary())):
            yield joined.as_py() + end

    def serialize(texts: Iterable[str | None]) -> Iterator[bytes]:
        held, length = [], 0
        for text in texts:
            text = text or ""
            if not by_word:
                yield np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, width).tobytes() + end
                continue
            held.append(text)
            length += len(text)
            if length >= TEXT_AT_ONCE:
                yield from together(held)
                held, length = [], 0
        if held:
            yield from together(held)

    serialize.width = width
    return serialize


def train_dictionary(samples: Iterable[bytes]) -> bytes:
    """A zstandard dictionary for documents like the samples; the samples themselves where
    they are too few or too small to train on."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, *, by_word: bool = False,
                      end_id: int | None = END_ID) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write the store.

    ``end_id`` is appended to each document.  Rows without a ``doc_id`` come first, and rows
    that share one are ordered by text, so equal input gives an equal sequence.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    serialize = encoder(tokenizer_path, by_word, end_id)
    sample = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS).toLocalIterator()
    dictionary = train_dictionary(serialize(row["text"] for row in sample))
    key = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(key, dictionary, int(serialize.width[-1]))], "hash string, dictionary binary, width int").write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        serialize = encoder(tokenizer_path, by_word, end_id)
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=True)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames, held = [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])[:-1])).astype(np.int64)
            present = [i for i in ids if i is not None]
            return pd.DataFrame({
                "part": [part], "block": [number], "first_id": pd.array([present[0] if present else None], "Int64"),
                "last_id": pd.array([present[-1] if present else None], "Int64"), "tokens_before": [before],
                "dictionary": [key], "doc_ids": [ids], "n_tokens": [counts], "offsets": [offsets], "payload": [b"".join(frames)]})

        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].astype("Int64"), serialize(batch["text"])):
                ids.append(None if doc_id is pd.NA else int(doc_id))
                counts.append(len(raw) // int(serialize.width[-1]))
                frames.append(compressor.compress(raw))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    number, before = number + 1, before + sum(counts)
                    ids, counts, frames, held = [], [], [], 0
        if frames:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("tokens"))
    # One row for each task that wrote, so this window stays small at any size.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("part", F.coalesce(before, F.lit(0)).alias("first_token")).write.parquet(f"{path}/parts")


def _frames(width: str, dictionary: bytes, doc_ids, counts, offsets, payload: bytes) -> Iterator[tuple[int, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for doc_id, count, begin, end in zip(doc_ids, counts, offsets, [*offsets[1:], len(payload)]):
        yield doc_id, np.frombuffer(decompressor.decompress(payload[begin:end]), width)


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes, str]:
    """Hash and dictionary of a store, and the type of its ids."""
    key, dictionary, width = spark.read.parquet(f"{path}/dictionary").select("hash", "dictionary", "width").first()
    if hashlib.sha256(dictionary).hexdigest() != key:
        raise ValueError(f"the dictionary of {path} is damaged")
    return key, bytes(dictionary), f"<u{width}"


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, list[int]]:
    """Ids of a few documents; only the blocks that can hold them are read, and of those
    only the documents' own frames are decompressed."""
    _, dictionary, width = _dictionary(spark, path)
    near = F.lit(False)
    for i in doc_ids:
        near |= F.lit(i).between(F.col("first_id"), F.col("last_id"))
    found = {}
    for row in spark.read.parquet(f"{path}/blocks").where(near).toLocalIterator():
        ends = [*row["offsets"][1:], len(row["payload"])]
        for doc_id, begin, end in zip(row["doc_ids"], row["offsets"], ends):
            if doc_id in doc_ids:
                (_, ids), = _frames(width, dictionary, [doc_id], [0], [0], bytes(row["payload"][begin:end]))
                found[doc_id] = ids.tolist()
    return found


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole store back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` is the number of ids before the document; the checksum covers its ids as
    little-endian unsigned 32-bit integers.
    """
    key, dictionary, width = _dictionary(spark, path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary != key:
                    raise ValueError("a block was written with another dictionary")
                rows, start = [], row.first_token + row.tokens_before
                for doc_id, ids in _frames(width, dictionary, row.doc_ids, row.n_tokens, row.offsets, row.payload):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return (blocks.select("dictionary", "first_token", "tokens_before", "doc_ids", "n_tokens", "offsets", "payload")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_index_of(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token store in the workspace with the lower-casing word
    tokenizer, and return the index read back from its files.  An empty table gives an
    empty index."""
    path = fresh_folder(docs.sparkSession, "token-store")
    write_token_store(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)
    return token_index(docs.sparkSession, path)


def token_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents and list where each document's ids lie."""
    return token_index_of(spark.read.parquet(f"{folder}/documents.parquet"))
