import collections
import os
import random
import zlib

import numpy as np

from loadlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_rebuild_every_document(spark, docs):
    rnd = random.Random(1)
    texts = [" ".join(f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(0, 60))) for _ in range(60)]
    texts += [None, "", "  two  blanks \n\n", "it's <|endoftext|> here", "é　ö", "long text " * 900, texts[0]]
    rows = packing.pack(docs(enumerate(texts)), TOKENIZER, 512).collect()
    placed, by_doc = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    for i, text in enumerate(texts):
        ids, at = token_ids(text), 0
        for r in sorted(by_doc[i], key=lambda r: r.piece):
            assert r.start == at and (r.length == 512 or r.piece == 0)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    total = sum(r.length for r in rows)
    assert len(placed) <= -(-total // 512) + 2


def test_plan_uses_each_length_as_often_as_it_comes():
    rnd = random.Random(2)
    for many in (1, 50, 5000):
        histogram = collections.Counter(min(100, int(rnd.expovariate(0.05)) + 1) for _ in range(many))
        used = collections.Counter()
        plan = packing.pack_histogram(dict(histogram), 100)
        for lengths, n in plan:
            assert sum(lengths) <= 100
            for length in lengths:
                used[length] += n
        assert used == histogram
        least = -(-sum(k * v for k, v in histogram.items()) // 100)
        assert sum(n for _, n in plan) <= 1.02 * least + 1


def test_empty_table(docs):
    assert packing.pack(docs([]), TOKENIZER).count() == 0


def test_long_runs_of_blanks_give_the_same_ids():
    encode = packing.token_encoder(*packing.read_vocabulary(TOKENIZER))
    for blanks in (" " * 12_000, "\n \t" * 5_000, "\u2003\n" * 6_000):
        for text in (f"a{blanks}b", f"{blanks}'s", f"x.{blanks}", f"{blanks}\n1{blanks}é", blanks + "<|endoftext|>"):
            assert [*encode(text).tolist(), packing.END_ID] == token_ids(text)
    assert len(encode(f"a{' ' * 1_000_000}b")) > 1000
