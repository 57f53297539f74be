import os
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from marquee.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, parse_ranks
from marquee.llm.texts import SPLIT_PATTERN, vocabulary_file
from marquee.llm.token_counts import count_tokens
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.session import fresh_folder

from .rows import SCHEMA, documents


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library(spark):
    got = count_tokens(spark.createDataFrame(documents(), SCHEMA), vocabulary_file("byte_bpe_50k.json")).collect()
    encode = library("byte_bpe_50k.json").encode
    want = [(r[0], len((r[1] or "").encode()), len(encode(r[1] or "", add_special_tokens=False).ids)) for r in documents()]
    assert Counter(map(tuple, got)) == Counter(want)


def test_token_files_give_back_all_ids_in_order(spark):
    folder = fresh_folder(spark, "token-files")
    write_token_files(spark.createDataFrame(documents(), SCHEMA), vocabulary_file("word_bpe_49k.json"), folder)
    encode, read = library("word_bpe_49k.json").encode, read_token_files(spark, folder).orderBy("start").collect()
    want = Counter((r[0], tuple([*encode(r[1] or "", add_special_tokens=False).ids, 1])) for r in documents())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in read) == want
    assert [r.doc_id for r in read] == sorted((r[0] for r in documents()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in read] == [0, *np.cumsum([len(r.ids) // 4 for r in read])[:-1].tolist()]


def test_no_documents_give_empty_token_files(spark):
    folder = fresh_folder(spark, "token-files")
    write_token_files(spark.createDataFrame([], SCHEMA), vocabulary_file("word_bpe_49k.json"), folder)
    assert read_token_files(spark, folder).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(spark):
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    got = decode_ids(encode_texts(spark.createDataFrame(documents(), SCHEMA), ranks), ranks).collect()
    want = [(r[0], tuple(encoding.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in documents()]
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == Counter(want)


def test_long_stretches_merge_like_short_ones():
    bpe = ByteBpe(parse_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")), SPLIT_PATTERN)
    for word in (b"thequickbrownfoxandthe" * 9, b"aaaaaaa" * 30, "éèñ".encode() * 40):
        assert bpe._contract([word, b"other"])[0].tolist() == bpe._contract_long(word).tolist()
