import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.packing import END_OF_DOCUMENT, _best_fit, _Encoder, evolve, pack_documents

from texts import SCHEMA, documents, sample_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_every_document_and_fill_sequences(spark):
    odd = ["It's 3.14,a B.C <|ENDOFTEXT|> x", "<|endoftext|>a.B", " a b É. ", "long words " * 4000]
    rows = [(i, *r[1:]) for i, r in enumerate(sample_rows() + [(0, text, None, None, 0) for text in odd])]
    got = pack_documents(documents(spark, rows), TOKENIZER, 1024).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(rows)
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT], np.uint32)
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        for r in own:
            assert r.start == r.piece * 1024
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + 1024].tobytes())
            assert r.length == len(ids[r.start : r.start + 1024])
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 1024 + 1


def test_evolution_improves_on_best_fit():
    lengths = [6] * 40 + [5] * 80 + [4] * 80 + [3] * 80  # fills 120 sequences exactly
    groups = evolve(lengths, 10, seed=1)
    assert sorted(i for g in groups for i in g) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in g) <= 10 for g in groups)
    assert 120 <= len(groups) < len(_best_fit([], list(range(len(lengths))), lengths, 10))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_capitals_with_combining_marks():
    text = "J\u030c T\u0308 H\u0331 E\u0301"
    with open(TOKENIZER, encoding="utf-8") as file:
        ids, _ = _Encoder(file.read()).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
