"""Test tree-reduction BPE encoding against a reference encoder that does not chunk its input."""

import hashlib
import random
import struct

import pytest

from jobtally.llm.byte_bpe import BytePairEncoding, TreeCodec, tokenize
from jobtally.llm.queries import token_round_trip
from tests.building import make_df, read_rows, values
from tests.llm.corpora import make_documents, generate_passage, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\n\t\r!.=-slrevdtma019é中😀\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    *(
        "'ll",
        "'re",
        "the",
        "ing",
        "aaaaaaa",
        "========",
        " " * 9,
        "\n" * 5,
        "00000",
        "<|endoftext|>",
    ),
]


def generate_edge_case_texts(num_texts: int) -> list[str]:
    rng = random.Random(num_texts)
    alphabets = (
        rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 12)) for _ in range(num_texts)
    )
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(70))) for alphabet in alphabets
    ]


@pytest.mark.parametrize("leaf_size", [1, 7, 24])
def test_tokens_match_reference_for_any_leaf_size(ranks, flat, leaf_size):
    codec = TreeCodec(ranks, leaf_size)
    for text in generate_edge_case_texts(150 * leaf_size):
        token_ids = codec.encode(text)
        assert token_ids == flat.encode_ordinary(text), repr(text)
        assert codec.decode(token_ids) == text.encode()


def test_join_is_associative_and_has_identity(ranks, flat):
    join = TreeCodec(ranks).join
    texts = iter(generate_edge_case_texts(900))
    for a, b, c in (
        map(flat.encode_ordinary, triple) for triple in zip(texts, texts, texts)
    ):
        assert join(join(a, b), c) == join(a, join(b, c))
        assert join([], a) == a == join(a, [])


def test_edge_case_rows_round_trip(spark, flat):
    texts = [
        None,
        "",
        "<|endoftext|>",
        generate_passage(100_000, 1),
        generate_passage(50_000, 2).replace(" ", ""),
        " " * 30_000 + "x",
    ]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    encoding = BytePairEncoding(spark)
    tokenized_df = tokenize(
        make_documents(spark, rows, "token_ids", "n_tokens"), encoding
    )
    actual_rows = tokenized_df.withColumn(
        "decoded", encoding.decode("token_ids")
    ).collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        expected = flat.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            expected,
            len(expected),
            (row.text or "").encode(),
        )


def test_handles_null_token_ids_and_empty_input(spark, ranks):
    encoding = BytePairEncoding(spark)
    assert (
        values(
            make_df(spark, "ids array<int>", [(None,), ([],)]).select(
                encoding.decode("ids")
            )
        )
        == [(b"",)] * 2
    )
    assert tokenize(make_documents(spark, []), encoding).collect() == []


def test_sample_matches_reference_and_is_encoded_once(spark, sample, flat):
    expected = []
    for doc in read_rows(sample, "documents"):
        text = doc["text"] or ""
        token_ids = flat.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    actual_df = token_round_trip(spark, sample)
    assert get_physical_plan(actual_df).count("bpe_encode") == 1
    assert values(actual_df) == sorted(expected)
