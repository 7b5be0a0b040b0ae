"""The named corpus jobs on a small folder: the columns they derive from the operators' results."""

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers
from corpora import ODD_TEXTS, prose

from equirank.llm import queries


@pytest.fixture(scope="module")
def folder(make_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i, 30 + i) for i in range(40)] + [prose(3, 33) + " "] + ODD_TEXTS
    make_docs(list(enumerate(texts))).write.parquet(f"{path}/documents.parquet")
    return path, [text or "" for text in texts]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_piece_digests(spark, folder):
    path, texts = folder
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    want = []
    for i, text in enumerate(texts):
        ids = model.encode(text, add_bos=True, add_eos=True)
        want.append((i, len(ids), sha256(packed(ids)).hexdigest(), sha256(model.decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, queries.piece_digests(spark, path).collect())) == want


def test_packed_tokens(spark, folder):
    path, texts = folder
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER))
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*model.encode(text, add_special_tokens=False).ids, queries.END_ID]
        want.append((i, start, len(ids), crc32(packed(ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.packed_tokens(spark, path).collect())) == want


def test_every_job_returns_every_document(spark, folder):
    path, texts = folder
    for job in (queries.shard_documents, queries.find_exact_copies, queries.find_near_copies, queries.score_quality,
                queries.judge_by_rules, queries.mix_languages, queries.score_language, queries.find_shingle_copies, queries.move_middles):
        assert sorted(r["doc_id"] for r in job(spark, path).select("doc_id").collect()) == list(range(len(texts))), job
    shards = queries.shard_documents(spark, path).collect()
    assert {(r["law"], r["grown_shard"]) for r in shards} == {("bytes", None)}
    moved = queries.move_middles(spark, path).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in moved} == {i: sha256(text.encode()).hexdigest() for i, text in enumerate(texts)}
    assert queries.scan_licenses(spark, path).count() == 0
