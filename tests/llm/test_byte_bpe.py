import os

import pytest
import tiktoken

from seedtopic.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, load_tokenizer, parse_ranks
from seedtopic.llm.queries import RANKS_FILE
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def expected(path):
    with open(path, "rb") as f:
        return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(f.read()), special_tokens={})


STRANGE = ["<|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaa", "​  x", "🦜🦜 emoji 👩‍👩‍👧", "a\r\n\r\n  b   \n", "日本語のテキスト", "İ ß ﬀ ́", "x" * 5000, "\x00\x01", "   ", "we'll they'RE"]


def test_ids_offsets_and_round_trip(table, odd_rows, path, expected):
    rows = odd_rows + [(900 + k, t) for k, t in enumerate(STRANGE)]
    encoded = encode_texts(table(rows), path, offsets=True)
    for r in encoded.select("doc.text", "ids", "starts").collect():
        assert r.ids == expected.encode_ordinary(r.text or "")
        assert r.starts == (expected.decode_with_offsets(r.ids)[1] if r.ids else [])
    decoded = decode_ids(encoded.drop("starts"), path).select("doc.text", "decoded").collect()
    assert len(decoded) == len(rows)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in decoded)


def test_random_characters_encode_alike(path, expected):
    import random

    draw = random.Random(5)
    ranges = [(32, 126), (9, 13), (0xA0, 0x24F), (0x370, 0x4FF), (0x4E00, 0x4FFF), (0x1F300, 0x1F5FF)]
    texts = ["".join(chr(draw.randint(*draw.choice(ranges[: 1 + k % 6]))) for _ in range(200)) for k in range(600)]
    texts += [prose(k, 300) for k in range(100)] + ["".join(draw.choice("ainters o") for _ in range(400)) for _ in range(300)]
    with open(path, "rb") as f:
        found = load_tokenizer(f.read(), SPLIT_PATTERN).encode_batch(texts, add_special_tokens=False)
    assert [x.ids for x in found] == expected.encode_ordinary_batch(texts)


def test_no_rows(table, path):
    assert decode_ids(encode_texts(table([]), path), path).count() == 0
