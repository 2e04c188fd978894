"""Token alignment against a version that compares every token with every other."""

import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", " ", "  two  spaces ", "<|endoftext|> </s><s>", "naïve café — “quoted”", "漢字かな 🎉\n\n\ttab", "▁ low line", "a\x00b",
       "<0x41> é", "internationalization of anticonstitutionnellement", "ab" * 3_000]


def plain(rows):
    """The same report from token byte ranges, all pairs compared."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {c: c for c in visible} | {256 + i: c for i, c in enumerate(x for x in range(256) if x not in visible)}
    found = []
    for doc_id, text in rows:
        sides = [[(i, bytes(code[ord(c)] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text or "")]]
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in sides):
            found.append((doc_id, [], [], [], []))
            continue
        spans = []
        for side in sides:
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        found.append((doc_id, *spans, groups, links))
    count = {}
    for *_, links in found:
        for pair in set(links):
            count[pair] = count.get(pair, 0) + 1
    most = {}
    for (i, _), n in count.items():
        most[i] = max(n, most.get(i, 0))
    return [(d, len(x), len(y), len(g), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, x, y, g, links in found]


@pytest.mark.parametrize("piece, chunk", [(1 << 21, 1 << 24), (100, 300)])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, piece, chunk):
    rng = np.random.default_rng(5)
    texts = [None, *ODD, ODD[4], *[" ".join(rng.choice(ODD[2:10] + "the storm of glass, ember".split(), 12)) for _ in range(12)]]
    rows = [(i // 2 if i else None, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(alignment, "PIECE_BYTES", piece)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    given = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, pair string, chunk int").repartition(3)
    found = alignment.align_documents(given, *FILES).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain(rows), key=repr)
    assert sum(r["n_links"] > 0 for r in found) > 10 and sum(r["n_a"] == 0 for r in found) >= 2


def test_both_byte_level_encoders_agree():
    own, other = alignment.byte_level_vocabulary(FILES[0]), Tokenizer.from_file(FILES[0])
    other.encode_special_tokens = True
    chars = [chr(c) for c in range(1, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    texts = [*ODD, "x" + " " * 1_000_000 + "y\n", *[f"a{x}1{x}. {x}  {x}{x}b\n{x}" for x in chars]]
    assert own.encode(texts) == [other.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_documents(empty, *FILES).count() == 0
