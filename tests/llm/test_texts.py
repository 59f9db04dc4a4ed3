import re

import numpy as np
import pyarrow as pa

from loadlens.llm.texts import ALPHANUMERIC, NOT_BLANK, SLICE_BYTES, ngrams, small_batches, word_slices


def words_of(texts, table):
    out = []
    for row, end, words in word_slices(pa.array(texts, pa.string()), table):
        assert row == len(out)
        out += [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        assert len(out) == end
    return out


def test_words_and_hashes_follow_the_patterns():
    texts = ["The CAT, the cat", None, "", "é È_x 1a\tb", " ", "end", "x" * (SLICE_BYTES + 5) + " cat"]
    for table, pattern in ((ALPHANUMERIC, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), (NOT_BLANK, "[^\x20\x09-\x0d]+")):
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
        expected = [re.findall(pattern, t) for t in lower]
        got = words_of(texts, table)
        assert [len(x) for x in got] == [len(x) for x in expected]
        known = {}
        for hashes, words in zip(got, expected):
            for h, w in zip(hashes, words):
                assert known.setdefault(w, h) == h
        assert len(set(known.values())) == len(known)


def test_ngrams_depend_on_order_and_length():
    a = np.array([5, 6, 7], dtype=np.uint64)
    assert ngrams(a, 3)[0] != ngrams(a[::-1].copy(), 3)[0]
    assert len(ngrams(a, 4)) == 0 and len(ngrams(a[:0], 1)) == 0


def test_large_batches_of_texts_are_cut_between_rows():
    texts = [None, "a" * (SLICE_BYTES // 3), "", "é" * SLICE_BYTES, *["b" * 1000] * 3000, None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    parts = list(small_batches([batch, batch.slice(0, 0), batch.slice(2, 5)]))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist() + batch.slice(2, 5).to_pylist()
    assert all(p.num_rows == 1 or sum(len((t or "").encode()) for t in p.column("text").to_pylist()) <= SLICE_BYTES for p in parts)
