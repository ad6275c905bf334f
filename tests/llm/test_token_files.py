import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardwise.llm import token_files as tf
from wardwise.session import scratch_path


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_text(source):
    parts = [" ", "\n", "\t", "a", "Bc", "'s", "'ll", "é", ".", ",", "12", "<|endoftext|>", "\u00a0", "中", "😀", "\u0301", " the", "\0", "\x1c", "w" * 70]
    return "".join(source.choice(parts) for _ in range(source.randrange(9)))


@pytest.mark.parametrize("change", [{}, {"normalizer": {"type": "Lowercase"}}])
def test_ids_equal_the_tokenizer(tokenizer_file, monkeypatch, change):
    """Also where pieces are forgotten on the way, and for a tokenizer that changes texts first."""
    monkeypatch.setattr(tf, "KNOWN_PIECES", 300)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = tf.TextEncoder(json.dumps(json.load(f) | change))
    assert encoder.by_piece == (not change)
    source = random.Random(1)
    for _ in range(100):
        texts = [odd_text(source) for _ in range(50)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, encoder.type).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("length", [4, 2048])
def test_documents_come_back_from_the_files(spark, odd_documents, no_documents, tokenizer_file, length):
    files = tf.write_token_files(odd_documents, scratch_path(spark, "tokens"), tokenizer_file, length=length)
    found = sorted(tf.read_token_files(files).collect())
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for row, doc in zip(found, sorted(odd_documents.collect(), key=lambda r: r.doc_id), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = tf.TokenFile(files.first().path)
    ids, mask = file[len(file) - 1]
    assert len(ids) == len(mask) == length and not ids.flags.owndata
    assert tf.read_token_files(tf.write_token_files(no_documents, scratch_path(spark, "tokens"), tokenizer_file)).count() == 0
