import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tripwire.llm import token_ids
from tripwire.llm.token_files import read_token_files, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=FILES)
def both(request):
    with open(path(request.param), encoding="utf-8") as file:
        own = token_ids.Encoder(file.read())
    plain = Tokenizer.from_file(path(request.param))
    return own, plain


LETTERS = "".join(map(chr, range(0xC0, 0x250)))


@settings(max_examples=600, deadline=None)
@given(text=st.lists(st.text(alphabet=st.sampled_from("abcdeXYZ" + LETTERS), max_size=6), max_size=6).map(" ".join) |
       st.text(alphabet=st.one_of(st.sampled_from("aAbIΣİßé1² _'s.,!?;:-\t\n\r\x1c\x85\xa0 ́​中½<|>"),
                                       st.characters(codec="utf-8")), max_size=40))
def test_word_by_word_equals_whole_text(both, text):
    own, plain = both
    assert np.frombuffer(own.encode([text], 2)[0], own.dtype).tolist() == [*whole(plain, text), 2]


def test_special_tokens_have_ids_of_their_own(both):
    own, plain = both
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|ENDOFTEXT|>y", "<|startoftext|>a", "<|endoftext"):
        assert np.frombuffer(own.encode([text], 2)[0], own.dtype).tolist() == [*whole(plain, text), 2]
    assert plain.token_to_id("<|endoftext|>") in whole(plain, "a <|endoftext|> b")


def test_memory_stays_bounded(both, monkeypatch):
    own, plain = both
    monkeypatch.setattr(token_ids, "REMEMBERED", 50)
    for i in range(20):
        text = " ".join(f"w{i}x{j}" for j in range(20)) + " " + "long" * 30
        assert np.frombuffer(own.encode([text], 2)[0], own.dtype).tolist() == [*whole(plain, text), 2]
        assert len(own) <= 50 and max(map(len, own), default=0) <= token_ids.LONGEST_REMEMBERED
    assert own.encode([], 2) == []


def test_files_round_trip(spark, scratch_dir):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    out = os.path.join(scratch_dir, "files")
    write_token_files(docs, out, path(FILES[0]), end_id=2)
    plain, start = Tokenizer.from_file(path(FILES[0])), 0
    back = read_token_files(spark, out).orderBy("doc_id").collect()
    for row, doc in zip(back, docs.orderBy("doc_id").collect(), strict=True):
        assert (row["doc_id"], row["start"], row["ids"]) == (doc["doc_id"], start, [*whole(plain, doc["text"] or ""), 2])
        assert row["n_tokens"] == len(row["ids"])
        start += row["n_tokens"]
    group = pq.ParquetFile(sorted(glob.glob(f"{out}/tokens/*.parquet"))[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["ids.list.element"].has_dictionary_page
    assert columns["doc_id"].has_column_index and columns["ids.list.element"].has_offset_index


def test_odd_rows(spark, scratch_dir):
    rows = [(None, "a", 1), (5, None, 2), (5, "", 3), (1, "b " * 100_000, 4), (5, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    write_token_files(df, scratch_dir + "/a", path(FILES[0]), end_id=2)
    back = sorted(((r["start"], r["doc_id"], r["n_tokens"]) for r in read_token_files(spark, scratch_dir + "/a").collect()))
    assert [r[1] for r in back] == [None, 1, 5, 5, 5]
    assert all(a[0] + a[2] == b[0] for a, b in zip(back, back[1:]))
    write_token_files(df.limit(0), scratch_dir + "/b", path(FILES[0]), end_id=2)
    assert read_token_files(spark, scratch_dir + "/b").count() == 0
