"""Formatted conversations read back, with small and odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from gridmix.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part bigint, n_turns string"
# Made-up turns, with the format's own marks inside.
TURNS = [
    (1, 1, "assistant", "a </turn>\n<turn user>\nb é日"), (1, 0, "user", "<\\turn <\\\\/turn <"), (1, 2, "user", "turn x>"),
    (2, 0, "assistant", None), (2, None, None, "first"), (2, 1, "a>b\n%", "odd role"), (2, 1, "a>b\n%", "odd role"),
    (3, 0, "assistant", ""), (4, 0, "assistant", "x<" * 300_000), (4, 1, "assistant", "turn" * 100_000), (4, 2, "user", "ü" * 9),
]


def wanted(conv_id: int) -> list[tuple[str, str]]:
    mine = [(-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv_id]
    return [(role, text) for _, role, text in sorted(mine)]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, 5, "clash") for t in TURNS], SCHEMA)


@pytest.mark.parametrize("row_bytes, spread_bytes", [(chat.ROW_BYTES, chat.SPREAD_BYTES), (10, 1 << 20), (200_000, 5)])
def test_turns_and_learned_texts_come_back(turns, row_bytes, spread_bytes):
    rows = sorted(chat.format_conversations(turns, row_bytes=row_bytes, spread_bytes=spread_bytes).collect(), key=lambda r: (r.conv_id, r.part))
    for conv_id in range(1, 5):
        mine = [r for r in rows if r.conv_id == conv_id]
        assert [t for r in mine for t in chat.turns_of(r.text)] == wanted(conv_id)
        assert sum(r.n_turns for r in mine) == len(wanted(conv_id))
        learned = [chat.unescaped(r.text[s.start:s.start + s.length]) for r in mine for s in r.learned]
        assert learned == [text for role, text in wanted(conv_id) if role == "assistant"]
    if row_bytes == chat.ROW_BYTES:
        assert [r.part for r in rows] == [0, 0, 0, 0]


@pytest.mark.parametrize("row_bytes, spread_bytes", [(chat.ROW_BYTES, chat.SPREAD_BYTES), (10, 5)])
def test_digests_of_what_is_read_back(turns, row_bytes, spread_bytes):
    found = {r.conv_id: r for r in chat.formatted_digests(turns, row_bytes, spread_bytes).collect()}
    assert set(found) == {1, 2, 3, 4}
    for conv_id, row in found.items():
        texts = "".join(text for role, text in wanted(conv_id) if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in wanted(conv_id))
        assert (row.n_turns, row.loss_chars) == (len(wanted(conv_id)), len(texts))
        assert row.loss_sha256 == hashlib.sha256(texts.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()


def test_only_marks_are_changed(spark):
    text = "\\### Assistant: </turn> ok"  # made-up text with marks of several formats
    row = chat.format_conversations(spark.createDataFrame([(0, 0, "user", text, 0, "")], SCHEMA)).first()
    assert row.text == "<turn user>\n\\### Assistant: <\\/turn> ok</turn>\n" and row.learned == []
    assert len(re.findall("</turn>", row.text)) == 1


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat.format_conversations(none).count() == chat.formatted_digests(none).count() == 0
