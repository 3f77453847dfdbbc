"""Token files read back what the tokenizer gives for each whole text."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfrank.llm import token_files
from shelfrank.workspace import fresh_dir

#: Made-up texts with the marks that word-wise encoding could get wrong.
TEXTS = [
    "Plain words, and more words.", "", None, "word). (word)... <|endoftext|>. <|ENDOFTEXT|>!", "É. é! ΟΔΟΣ. Σ –. ²! it's it'S. 'S",
    "a b c\x1cd\x85e", "é. ́x", "x" * 5000, "&&& a&&& .a. ..", "12,5% $9.99 ###",
]


def test_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(i // 2 * 7, t, i) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    folder = fresh_dir(spark, "token-test")
    index = token_files.write_token_files(documents, folder, file, 2, by_word=True)
    found = sorted(token_files.token_file_digests(spark, folder).collect(), key=lambda r: (r["start"]))
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, (r[1] or "").encode())):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    assert sum(s["tokens"] for s in index["shards"]) == start


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    folder = fresh_dir(spark, "token-test")
    token_files.write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.token_file_digests(spark, folder).count() == 0
