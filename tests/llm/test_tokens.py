"""Token ids against the tokenizers' own libraries, and packed files against what was written."""

import os

import numpy as np
import pytest
from corpora import prose

from equirank.llm import pieces, token_files


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(odd_docs, tokenizer_dir, no_docs):
    import sentencepiece

    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = pieces.encode_and_decode(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    want = sorted((str(r["doc_id"]), np.array(library.encode(r["text"] or "", add_bos=True, add_eos=True), "<u4").tobytes())
                  for r in odd_docs.collect())
    assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in found) == want
    assert all(r["decoded"] == library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert pieces.encode_and_decode(no_docs, model).count() == 0


def test_token_files_round_trip(spark, odd_docs, make_docs, no_docs, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    docs = odd_docs.union(make_docs([(100 + i, prose(i, 50)) for i in range(50)])).where("doc_id is not null")
    token_files.write_token_files(docs, file, 2, f"{tmp_path}/tokens")
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted(r["doc_id"] for r in docs.collect())
    start = 0
    for row in found:
        assert (row["start"], 4 * row["n_tokens"]) == (start, len(row["ids"]))
        start += row["n_tokens"]
    want = sorted((r["doc_id"], np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
                  for r in docs.collect())
    assert sorted((r["doc_id"], bytes(r["ids"])) for r in found) == want
    token_files.write_token_files(no_docs, file, 2, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 32])
def test_any_run_of_packed_ids_reads_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, np.uint64).astype(np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == (1000 * width + 7) // 8
    for start, count in ((0, 1000), (1, 1), (333, 500), (999, 1), (5, 0)):
        assert token_files.unpack_ids(packed, width, start, count).tolist() == ids[start:start + count].tolist()


def test_an_id_that_does_not_fit_is_an_error():
    with pytest.raises(ValueError):
        token_files.pack_ids(np.array([8], np.uint32), 3)
