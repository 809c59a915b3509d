"""Empty tables and the digests that jobs return."""

import os
import zlib

from tokenizers import Tokenizer

from tarnflow.llm.jobs import token_id_files, tokenizer_file
from tarnflow.llm.mixing import mix_sources, mixed_documents, taken_words


def test_a_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")
    assert taken_words(mix_sources(empty)).count() == 0 and mixed_documents(empty, mix_sources(empty)).count() == 0
    wordless = spark.createDataFrame([(1, None, "a", 0), (2, " ", None, 1)], empty.schema)
    assert [r.taken for r in taken_words(mix_sources(wordless)).collect()] == [0, 0]


def test_token_id_files_equal_the_library(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    tokenizer, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r)[1:] for r in token_id_files(spark, tables).collect()}
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert len(got) == len(texts)
