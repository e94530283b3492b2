import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.token_files import WordEncoder, read_token_ids, token_index, write_token_files


def _tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


# Made-up texts with every kind of white space and mark next to one another.
_ODD = ["", " ", "a", " a", "a ", "a  b", "a\nb", "a \n b", "a\n\nb", "a.\nThe b,", "it's we'll, don't.", "x,, y.. z,.", "é, ñ. ß,1.",
        "\n", "\n\n a", "a\tb c", "a  b", "\x00a b", "12,5 1. 2,", "¿qué? «là»", "中文, 字。", "a\r\nb", "<|endoftext|> a <|endoftext|>",
        "word " * 5000, "The the the, the. the", "\U0001f600 ok, \U0001f600.", "tail,", "a , b . c", "d\n\te", "²,. ª,"]


def test_word_by_word_equals_whole_texts():
    data = _tokenizer()
    whole, words = Tokenizer.from_str(data), WordEncoder(data, 2, keep=20)
    for text, ids in zip(_ODD, words.encode(pa.array(_ODD)), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_round_trip(spark, scratch_dir):
    data, folder = _tokenizer(), f"{scratch_dir}/tokens"
    texts = _ODD + [None] + [f"Some short text, number {i}, and the rest of it." for i in range(300)]
    rows = [(1000 - i, text, "clash") for i, text in enumerate(texts)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string"), data, folder)
    whole, start, want = Tokenizer.from_str(data), 0, {}
    for i, text, _ in sorted(rows):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_index(spark, folder).collect()}
    assert got == want
    one = read_token_ids(spark, folder, [1000 - 2, 1000 - 5]).collect()
    assert {r["doc_id"]: r["ids"] for r in one} == {998: whole.encode("a").ids + [0], 995: whole.encode("a  b").ids + [0]}


def test_no_documents(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), _tokenizer(), f"{scratch_dir}/none")
    assert token_index(spark, f"{scratch_dir}/none").count() == 0


def test_common_words_are_asked_about_once_however_many_rare_ones_pass():
    encoder, asked = WordEncoder(_tokenizer(), 2, keep=50), []
    ask = encoder._ask
    encoder._ask = lambda texts: asked.extend(texts) or ask(texts)
    for i in range(10):
        [*encoder.encode(pa.array([" ".join(["start common common, common!", *(f"rare{i}x{j}" for j in range(60))])]))]
    assert " ".join(asked).split().count("common") == 1
