"""Test BPE encoding against the tokenizers library, and chat formatting by round trip."""

from __future__ import annotations

import json
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import edge_case_texts, collect_by_id, table
from tests.support.compare import collect_rows
from tillwise.functions.literals import create_literal_df
from tillwise.llm import bpe, chat
from tillwise.llm.byte_pairs import BPEModel
from tillwise.llm.queries import get_word_tokenizer_path

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\0aAs'é1٣!İΣßǅ漢😀\u0301\u200b",
    "  ",
    "'re",
    "'LL",
    "the",
    "</w>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "internationalisation" * 4,
    "a" * 99,
    "=" * 70,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(name):
    path = str(Path(get_word_tokenizer_path()).with_name(name))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(300)
    ]
    ref_tokenizer = Tokenizer.from_file(path)
    codec = bpe.Codec(bpe.read_tokenizer(path))
    expected_ids = [
        ref_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        pa.concat_arrays(list(codec.encode(pa.array(texts)))).to_pylist()
        == expected_ids
    )
    sequences = expected_ids + [ids[1:] for ids in expected_ids]
    expected_texts = [
        ref_tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == expected_texts


def test_words_are_split_at_unmergeable_byte_pairs():
    model = BPEModel(json.loads(bpe.read_tokenizer(get_word_tokenizer_path()))["model"])
    assert model.fragment_bounds(
        np.frombuffer(b"the\x01the", np.uint8), np.array([0, 7])
    ).tolist() == [0, 3, 4, 7]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(bpe.read_tokenizer(get_word_tokenizer_path())) | {
        "pre_tokenizer": {"type": "Metaspace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(tmp_path / "other.json"))


def test_every_row_is_encoded_and_decoded(spark):
    docs = table(spark, edge_case_texts())
    ref_tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    expected_rows, expected_texts = [], []
    for row in collect_rows(docs):
        ids = ref_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        expected_texts.append(ref_tokenizer.decode(ids, skip_special_tokens=False))
        digests = [
            sha256(data).hexdigest()
            for data in (
                struct.pack(f"<{len(ids)}I", *ids),
                expected_texts[-1].encode(),
            )
        ]
        expected_rows.append((row["doc_id"], len(ids), *digests, ids))
    encoded_df = bpe.encode_with_checksums(docs, get_word_tokenizer_path())
    assert sorted(map(tuple, encoded_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )
    decoded_df = bpe.decode(
        bpe.encode(docs, get_word_tokenizer_path()), get_word_tokenizer_path()
    )
    assert sorted(row["text"] for row in collect_rows(decoded_df)) == sorted(
        expected_texts
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_literal_df(
        spark,
        [(1, None), (2, [0, None, -1, 10**6, 1])],
        {"doc_id": "bigint", "ids": "array<int>"},
    )
    assert collect_by_id(bpe.decode(ids_df, get_word_tokenizer_path())) == {
        1: {"text": ""},
        2: {"text": '! "'},
    }


def test_formats_conversation_with_chat_template(spark):
    # Synthetic conversation turns.
    turns_df = create_literal_df(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "Hi\\")], TURNS_SCHEMA
    )
    (row,) = collect_rows(chat.format_conversations(turns_df))
    assert row["text"] == r"<s>user<|says|>Hi\\</s><s>assistant<|says|>é<\/s></s>"
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"é<\/s>"
    ]


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 600])
def test_arbitrary_turns_round_trip(spark, max_part_bytes):
    # Synthetic turns that try to inject the template's control tokens.
    rng = random.Random(0)
    fragments = [*chat.ChatTemplate().controls, "\\", "<", "</", "s>", "\n", "😀", "ok"]
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(60)]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            or rng.choice([None, ""]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:9], (99, 0, "assistant", "long " * 50_000)]
    turns_df = (
        create_literal_df(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS part", "2 AS size", "3 AS long_id")
    )
    formatted_df = chat.format_conversations(turns_df, max_part_bytes=max_part_bytes)
    summaries = collect_by_id(
        chat.parse_and_summarise(formatted_df).drop("formatted_chars"), "conv_id"
    )

    assert summaries.keys() == {row[0] for row in rows}
    assert (formatted_df.filter("conv_id = 0").count() > 5) == (max_part_bytes == 600)
    for conv_id, summary in summaries.items():
        conv_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        assert summary == {
            "n_turns": len(conv_turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }


def test_empty_input_returns_no_conversations(spark):
    assert not collect_rows(
        chat.parse_and_summarise(
            chat.format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
        )
    )


def test_rejects_template_with_overlapping_control_tokens():
    with pytest.raises(ValueError, match="told apart"):
        chat.ChatTemplate(opening="<<", closing="<<<")
