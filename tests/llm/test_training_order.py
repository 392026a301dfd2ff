"""The permutation, and an exact round trip from shards to the documents' ids."""

from collections import Counter

import numpy as np
import pytest

from revshift.llm.packing import cut_documents
from revshift.llm.tokens import tokenizer_spec
from revshift.llm.training_order import ordered_windows, permuted, write_shards


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_every_slot_is_taken_once(size):
    got = permuted(np.arange(size), size, 7)
    assert sorted(got) == list(range(size))
    assert size < 64 or (list(got) != list(range(size)) and list(got) != list(permuted(np.arange(size), size, 8)))


def test_windows_give_back_all_ids(spark):
    rows = [(i, "some words and more " * (i % 40)) for i in range(200)] + [(None, None), (3, "again"), (3, "again")]
    documents, spec = spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_spec("word_bpe_49k.json")
    got = ordered_windows(documents, spec, window=32, shard_windows=10).collect()
    assert [r.slot for r in got] == list(range(len(got)))
    assert all(r.slot == 10 * r.shard + r.position and len(r.tokens) == 4 * 32 for r in got)
    assert all(set(r.tokens[4 * r.length:]) <= {0} and sum(r.lengths) == r.length for r in got)
    found = []
    for r in got:
        at = 0
        for piece in zip(r.doc_ids, r.starts, r.lengths):
            found.append((*piece, bytes(r.tokens[4 * at:4 * (at + piece[2])])))
            at += piece[2]
    cut = cut_documents(documents, spec, window=32).collect()
    assert Counter(found) == Counter((p.doc_id, p.start, p.length, bytes(p.ids)) for p in cut)
    assert len(got) < sum(p.length for p in cut) / 32 + documents.rdd.getNumPartitions() + 2
    assert ordered_windows(documents.limit(0), spec).count() == 0


def test_shard_files_are_read_from_any_slot(spark, tmp_path):
    documents = spark.createDataFrame([(i, "some words and more " * (i % 40)) for i in range(200)], "doc_id long, text string")
    windows = ordered_windows(documents, tokenizer_spec("word_bpe_49k.json"), window=32, shard_windows=10)
    want = [bytes(r.tokens) for r in windows.orderBy("slot").collect()]
    files = write_shards(windows, str(tmp_path / "shards")).orderBy("shard").collect()
    assert sum(r.windows for r in files) == len(want) and sorted(r.path for r in files) == sorted(map(str, (tmp_path / "shards").iterdir()))
    shard, position = divmod(27, 10)
    with open(files[shard].path, "rb") as file:
        file.seek(position * 4 * 32)
        rest = file.read() + b"".join(open(r.path, "rb").read() for r in files[shard + 1:])
    assert rest == b"".join(want[27:])
