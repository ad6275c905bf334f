"""Token ids as Arrow files of equal-length sequences, which readers map into memory and index without copying."""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwise.llm.arrow_map import saved, slices
from wardwise.llm.words import stretch_hashes
from wardwise.session import scratch_path

LENGTH = 2048
#: Sequences in each record batch but the last of a file.
BATCH = 128
END_ID = 0
KNOWN_PIECES = 1_000_000
#: New pieces that are tokenized as one text.
LINES = 100

_MANY_BLANKS = re.compile(r"\s\s\s|\s\s\Z")
#: Blanks of ASCII.
_BLANK = np.array([9 <= b <= 13 or 28 <= b <= 32 for b in range(256)])
#: First bytes of blanks beyond ASCII.
_FAR_BLANK = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80")
#: ASCII letters, and marks but for apostrophes, which may belong to a word.
_LATIN = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_MARK = np.array([33 <= b < 127 and b != 39 and not chr(b).isalnum() for b in range(256)])
#: What the tokenizer treats alike wherever a line begins with it.
_WORD = re.compile(r" ?\S+")


def blanks_pile_up(text: str) -> bool:
    """Whether three blanks stand together, or two at the end."""
    data = text.encode("utf-8", "surrogatepass")
    blank = _BLANK[np.frombuffer(data, np.uint8)]
    near = (blank[2:] & blank[1:-1] & blank[:-2]).any() or blank[-2:].all()
    return bool(near or not text.isascii() and _FAR_BLANK.search(data)) and _MANY_BLANKS.search(text) is not None


class TextEncoder:
    """Encodes whole texts; each distinct piece of them is asked of the tokenizer once and kept.

    A piece is a word with the blank before it, the marks behind it, or a line
    break.  Byte-level vocabularies never join pieces unless blanks pile up; such texts go to the
    tokenizer whole, as do those with special tokens, and all texts if the
    vocabulary is of another kind.  Pieces are told apart by 64-bit hashes.
    After KNOWN_PIECES all are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.dtype("H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I")
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        kind = json.loads(tokenizer_json)
        split = kind.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self.by_piece = plain and not kind.get("normalizer") and kind["model"]["type"] == "BPE" and not kind["model"].get("ignore_merges")
        self.line_break = self.whole("\n")[0]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}  # hash: number of the piece
        self.starts, self.sizes = array("q"), array("q")
        self.ids = array(self.type.char)

    def whole(self, text: str) -> array:
        return array(self.type.char, self.tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces.  All that have no blank but the first go to the tokenizer together, a line each."""
        alone = [k for k, piece in enumerate(pieces) if not _WORD.fullmatch(piece)]
        lines = pieces
        if alone:
            lines = list(pieces)
            for k in alone:
                lines[k] = "-"
        # Short texts, and without offsets, cost the tokenizer least.
        parts = ["\n".join(lines[k : k + LINES]) + "\n" for k in range(0, len(lines), LINES)]
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        ids = np.array([x for part in encoded for x in part.ids], self.type)
        ends = np.flatnonzero(ids == self.line_break)
        starts = np.append(0, ends[:-1] + 1)
        self.starts.frombytes((starts + len(self.ids)).tobytes())
        self.sizes.frombytes((ends - starts).tobytes())
        self.ids.frombytes(ids.tobytes())
        for k in alone:
            own = self.whole(pieces[k])
            at = k - len(pieces)
            self.starts[at], self.sizes[at] = len(self.ids), len(own)
            self.ids += own

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to what the tokenizer itself returns."""
        out: list[bytes] = [b""] * len(texts)
        pieced = []
        for k, text in enumerate(texts):
            if not self.by_piece or text[-1:].isspace() or self.special.search(text) or blanks_pile_up(text):
                out[k] = self.whole(text).tobytes()
            elif text:
                pieced.append(k)
        if not pieced:
            return out
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        # Line breaks keep texts apart.
        data = "\n".join(texts[k] for k in pieced).encode("utf-8", "surrogatepass") + b"\n" * 8
        raw = np.frombuffer(data, np.uint8)[:-7]
        begins = (raw == 32) | (raw == 10)
        begins[1:] |= raw[:-1] == 10
        begins[1:] |= _MARK[raw[1:]] & _LATIN[raw[:-1]]
        accented = (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7)
        begins[2:] |= _MARK[raw[2:]] & accented
        begins[0] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        distinct, first, which = np.unique(stretch_hashes(data, starts, ends), return_index=True, return_inverse=True)
        numbers = [self.known.get(h, -1) for h in distinct.tolist()]
        new = [k for k, number in enumerate(numbers) if number < 0]
        if new:
            for k, number in zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True):
                numbers[k] = self.known[int(distinct[k])] = number
            places = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self.learn([data[a:b].decode("utf-8", "surrogatepass") for a, b in places])
        number = np.array(numbers)[which]
        sizes = np.array(self.sizes)[number]
        # The break behind each text is none of its pieces.
        lengths = np.array([len(texts[k].encode("utf-8", "surrogatepass")) for k in pieced])
        text_ends = np.cumsum(lengths + 1) - 1
        breaks = np.searchsorted(starts, text_ends[:-1])
        sizes[breaks] = 0
        done = np.cumsum(sizes)
        place = np.repeat(np.array(self.starts)[number] - (done - sizes), sizes) + np.arange(done[-1])
        ids = np.array(self.ids)[place]
        edges = np.concatenate(([0], done[breaks], done[-1:]))
        for k, a, b in zip(pieced, edges[:-1], edges[1:], strict=True):
            out[k] = ids[a:b].tobytes()
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def _schema(id_type: np.dtype, length: int) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))),
    ])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode whole texts and write them below ``folder``, in ascending order of their ids.

    Texts follow each other, each with an end id, in sequences of ``length``
    ids; the last of a file is padded and its mask false there.  Each sequence
    names the documents that begin in it.  Null texts are empty.  Returns one
    row for each file: path, first_id, tokens and start, the number of ids in
    the files before it.  Only files in this table belong to the result; a
    task that ran twice leaves another behind.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        schema, width = _schema(encoder.type, length), encoder.type.itemsize
        end = np.array([END_ID], encoder.type).tobytes()
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        filesystem, place = pa.fs.FileSystem.from_uri(path)
        filesystem.create_dir(os.path.dirname(place))
        waiting, begun, written, first, any_row = bytearray(), [], 0, None, False
        full = BATCH * length * width

        with filesystem.open_output_stream(place) as sink, pa.ipc.new_file(sink, schema) as writer:

            def put(data: bytes, own: list[tuple[int | None, int]]) -> None:
                ids = np.frombuffer(data, encoder.type)
                rows = -(-len(ids) // length)
                padded = np.zeros(rows * length, encoder.type)
                padded[: len(ids)] = ids
                at = [[] for _ in range(rows)]
                for doc, k in own:
                    at[k // length].append({"doc_id": doc, "at": k % length})
                arrays = [
                    pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < len(ids)), length),
                    pa.array(at, schema.field("documents").type),
                ]
                writer.write_batch(pa.RecordBatch.from_arrays(arrays, schema=schema))

            for batch in slices(batches):
                docs_, texts = (c.to_pylist() for c in batch.columns)
                for doc, ids in zip(docs_, encoder.encode([t or "" for t in texts]), strict=True):
                    first, any_row = first if any_row else doc, True
                    begun.append((doc, len(waiting) // width))
                    waiting += ids + end
                    while len(waiting) >= full:
                        put(bytes(waiting[:full]), [x for x in begun if x[1] < BATCH * length])
                        begun = [(d, k - BATCH * length) for d, k in begun if k >= BATCH * length]
                        written += BATCH * length
                        del waiting[:full]
            if waiting:
                put(bytes(waiting), begun)
                written += len(waiting) // width
        if any_row:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first], pa.int64()), "tokens": [written]})

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(run, "path string, first_id long, tokens long"), "token-files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """One file, mapped into memory if it is local: ``file[k]`` is a sequence's ids and mask, without a copy."""

    def __init__(self, path: str):
        filesystem, place = pa.fs.FileSystem.from_uri(path)
        local = isinstance(filesystem, pa.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else filesystem.open_input_file(place))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.reader.get_batch, range(self.reader.num_record_batches))

    def __len__(self) -> int:
        n = self.reader.num_record_batches
        return (n - 1) * BATCH + self.reader.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.reader.get_batch(k // BATCH)
        return batch["ids"][k % BATCH].values.to_numpy(), batch["mask"][k % BATCH].values


def documents_in(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """For each document in a file: its id, place, number of ids and their checksum as 32-bit integers."""
    doc, begin, check, at, any_doc = None, 0, 0, 0, False
    for batch in TokenFile(path).batches():
        ids, mask = batch["ids"].flatten().to_numpy(), batch["mask"].flatten()
        ids = ids[: mask.true_count].astype("<u4")
        length = batch["ids"].type.list_size
        starts = [(x["doc_id"], row * length + x["at"]) for row, own in enumerate(batch["documents"].to_pylist()) for x in own]
        done = 0
        for key, k in starts:
            check = zlib.crc32(ids[done:k], check)
            if any_doc:
                yield doc, begin, at + k - begin, check
            doc, begin, check, done, any_doc = key, at + k, 0, k, True
        check = zlib.crc32(ids[done:], check)
        at += len(ids)
    if any_doc:
        yield doc, begin, at - begin, check


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document, from the files alone: doc_id, start, n_tokens and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc, begin, n, check = zip(*documents_in(path), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array([start + b for b in begin]), pa.array(n), pa.array(check, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # A few files for each task.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write all texts as token files in a new folder of the shared scratch space, and list the documents in them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer_file))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_output(spark.read.parquet(f"{folder}/documents.parquet"))
