import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm import token_files
from cartwheel.llm.tokenization import encoder

ODD = [
    None, "", " ", "Don't stop", "a,b  c.\nd", "<|ENDOFTEXT|> x<|endoftext|>y", "It'S 12ab3 ''ll", "İstanbul ΑΣ. ÉCOLE, ǅ x²", "x́, ≮ ≮", "long " * 3000,
]


def expected(tokenizer_path, text):
    return Tokenizer.from_file(tokenizer_path).encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_those_of_whole_texts(tokenizer_path):
    ids, starts = encoder(tokenizer_path).encode(pa.array(ODD, pa.string()), 1)
    for place, text in enumerate(ODD):
        assert ids[starts[place] : starts[place + 1]].tolist() == expected(tokenizer_path, text)


@settings(max_examples=100, deadline=None)
@given(st.text("aB'sé.,<|> \n1́", max_size=40))
def test_any_text_encodes_as_a_whole(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encoder(path).encode(pa.array([text]), 1)[0].tolist() == expected(path, text)


def test_files_give_back_every_document_in_order(spark, documents, tokenizer_path):
    docs = documents(ODD).repartition(3)
    corpus = token_files.write_token_files(docs, tempfile.mkdtemp(prefix="run-"), tokenizer_path)
    rows = sorted(token_files.token_file_digests(spark, corpus, batch_rows=3).collect())
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array(expected(tokenizer_path, text), "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_and_missing_ids_stay(spark, tokenizer_path):
    docs = spark.createDataFrame([(5, "a"), (None, "b c"), (5, "a")], "doc_id long, text string")
    corpus = token_files.write_token_files(docs, tempfile.mkdtemp(prefix="run-"), tokenizer_path)
    rows = token_files.token_file_digests(spark, corpus).collect()
    assert sorted((row.start, row.doc_id) for row in rows) == [(0, None), (3, 5), (5, 5)]


def test_an_empty_table_gives_an_empty_corpus(spark, documents, tokenizer_path):
    corpus = token_files.write_token_files(documents([]), tempfile.mkdtemp(prefix="run-"), tokenizer_path)
    assert not corpus.shards
    assert token_files.token_file_digests(spark, corpus).count() == 0
